"""Shared fixtures: one local Spark session, the data folders, and small table builders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)

from caseflow.session import build_session, ship_package
from caseflow.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    """A folder of the test data set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="caseflow-test-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoint,
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setCheckpointDir(checkpoint)
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's tables and outputs."""
    return tempfile.mkdtemp(prefix="caseflow-case-")


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write hand-made rows as ``<folder>/<table>.parquet`` with the declared schemas.

    Columns a row leaves out are null.
    """
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        values = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(values, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
