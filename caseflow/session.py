"""Spark session settings that the case jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session zone (all case timestamps are zone-less),
# adaptive execution with skew-join splitting (one case can own a large share of notes
# and queue messages), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    # A repeated key in a message is valid JSON; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "caseflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, so that on a cluster
    every executor (and a restarted driver) sees the same files. A folder set only with
    ``SparkContext.setCheckpointDir`` is used when the setting itself is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Make ``caseflow`` importable in Python workers (as ``--py-files`` would).

    Jobs that run Python in tasks (delivery, simulations) pickle objects of this
    package; executors then need the package. It is zipped once per session and shipped
    with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get("caseflow.package.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="caseflow-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("caseflow.package.shipped", "true")
