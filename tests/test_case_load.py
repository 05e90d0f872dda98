"""Checked loads on the given tables, split by date, against the rules stated row by row."""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseflow.operators.quality import CASE_RULES
from caseflow.plans.load import load_extract, store_tables
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables
from conftest import data_dir

NAMES = ("cases", "case_details", "tracking_notes")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def broken(row, table):
    for rule in CASE_RULES:
        value = row[rule.column] if rule.table == table else None
        if rule.table != table or (pd.isna(value) and rule.rule != "required"):
            continue
        if (pd.isna(value) if rule.rule == "required" else len(value) > rule.limit if rule.rule == "max_length"
                else not UUID.fullmatch(value) if rule.rule == "uuid" else value not in rule.allowed):
            return True
    return False


def expected(tables):
    stored = {n: t[t.created_at < datetime(2026, 6, 1)] for n, t in tables.items()}
    out, known, numbers = {}, set(stored["cases"].id), set(stored["cases"].voc_no)
    for name in NAMES:
        ids = set(stored[name].id)
        new = tables[name][tables[name].created_at >= datetime(2026, 5, 1)].drop_duplicates("id").sort_values(["created_at", "id"])
        for row in new.to_dict("records"):
            taken = row["id"] in ids or name == "cases" and row["voc_no"] in numbers
            reason = ("column_rule" if broken(row, name) else "duplicate_key" if taken
                      else "unknown_case" if name != "cases" and row["voc_master_id"] not in known else None)
            out[name, row["id"]] = reason
            if name == "cases" and not reason:
                known.add(row["id"])
                numbers.add(row["voc_no"])
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_turns_back_broken_rows(spark, scratch, name):
    tables, store = CaseTables(spark, data_dir(name)), TableStore(spark, scratch)
    given = {n: tables.read(n) for n in NAMES}
    old = {n: rows.where(F.col("created_at") < F.lit("2026-06-01").cast("timestamp_ntz")) for n, rows in given.items()}
    new = {n: rows.where(F.col("created_at") >= F.lit("2026-05-01").cast("timestamp_ntz")) for n, rows in given.items()}
    store_tables(store, old)
    got = {(r.table_name, r.id): r.reason for r in load_extract(store, new).collect()}
    assert got == expected({n: rows.toPandas() for n, rows in given.items()})
    assert {None, "column_rule", "duplicate_key", "unknown_case"} == set(got.values())
    for n in NAMES:
        loaded = sum(table == n and reason is None for (table, _), reason in got.items())
        assert store.read(n).count() == old[n].count() + loaded
        assert store.read(f"rejected_{n}").count() == sum(table == n and reason is not None for (table, _), reason in got.items())
    log = store.read("load_log").agg(F.sum("total"), F.sum("loaded") + F.sum("rejected")).first()
    assert log[0] == log[1] == len(got)
    assert load_extract(TableStore(spark, scratch), new).where("reason is null").isEmpty()
