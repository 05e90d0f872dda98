"""Checked loads: an extract of new cases, details and notes goes into the stored tables, and every
row that breaks a declared rule is turned back.

The store keeps an index of keys in hash buckets. A new extract is checked against the buckets that
its keys fall into, without reading the stored tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators.quality import CASE_RULES
from caseflow.sources.store import KeyedTable, TableStore

CHILD_TABLES = ("case_details", "tracking_notes")
KEY_SCHEMA = T.StructType([T.StructField("key", T.StringType())])


def key_index(store: TableStore, name: str) -> KeyedTable:
    """Keys in use: the ids of a table, or for ``case_numbers`` the numbers of all cases."""
    return KeyedTable(store, f"keys_{name}", "key", KEY_SCHEMA)


def keys_of(rows: DataFrame, column: str = "id") -> DataFrame:
    return rows.select(F.col(column).alias("key")).where("key is not null").distinct()


def store_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Store first tables as they are, whatever rules they break, with their key indexes."""
    for name, rows in tables.items():
        store.append(name, rows)
        key_index(store, name).write(keys_of(rows))
    key_index(store, "case_numbers").write(keys_of(tables["cases"], "voc_no"))


def _known(rows: DataFrame, column: str, index: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a ``flag`` that says whether the index holds their ``column``."""
    found = index.select(F.col("key").alias(column), F.lit(True).alias(flag)).distinct()
    return rows.join(found, on=column, how="left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _breaks_rule(table: str) -> Column:
    return reduce(Column.__or__, [rule.fails() for rule in CASE_RULES if rule.table == table])


def load_extract(store: TableStore, extract: Mapping[str, DataFrame]) -> DataFrame:
    """Append the sound rows of ``extract`` (cases and their child tables) to the stored tables.

    Returns one row per distinct id and table: table_name, id and reason, null for a loaded row. The
    first reason counts: 'column_rule'; 'duplicate_key', when the id, or the number of a case, is
    stored or belongs to an earlier row of the extract; 'unknown_case', when a detail or note names
    neither a stored nor a loaded case. Rejected rows go to ``rejected_<table>`` with their reason and
    the counts to ``load_log``. Loading the same extract again adds nothing.
    """
    load, checked = uuid.uuid4().hex, {}

    def settle(name: str, rows: DataFrame) -> None:
        """Store each row with its reason once; then append, reject and index from there."""
        checked[name] = store.write(f"checked_{name}", rows)
        columns = extract[name].columns
        loaded = checked[name].where("reason is null").select(*columns)
        store.append(name, loaded)
        store.append(f"rejected_{name}", checked[name].where("reason is not null").select(*columns, "reason", F.lit(load).alias("load")))
        key_index(store, name).replace(keys_of(loaded), keys_of(loaded))

    cases = extract["cases"].dropDuplicates(["id"])
    cases = _known(cases, "id", key_index(store, "cases").rows_near(keys_of(cases)), "id_stored")
    cases = _known(cases, "voc_no", key_index(store, "case_numbers").rows_near(keys_of(cases, "voc_no")), "number_stored")
    reason = F.when(_breaks_rule("cases"), "column_rule").when(F.col("id_stored") | F.col("number_stored"), "duplicate_key")
    # Of the cases that could be loaded, the earliest gets the number.
    place = F.row_number().over(Window.partitionBy("voc_no", F.col("reason").isNull()).orderBy("created_at", "id"))
    settle("cases", cases.withColumn("reason", reason).withColumn("place", place).withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("place") > 1), "duplicate_key").otherwise(F.col("reason"))))
    numbers = keys_of(checked["cases"].where("reason is null"), "voc_no")
    key_index(store, "case_numbers").replace(numbers, numbers)

    for name in CHILD_TABLES:
        rows = extract[name].dropDuplicates(["id"])
        rows = _known(rows, "id", key_index(store, name).rows_near(keys_of(rows)), "id_stored")
        rows = _known(rows, "voc_master_id", key_index(store, "cases").rows_near(keys_of(rows, "voc_master_id")), "case_known")
        settle(name, rows.withColumn("reason", F.when(_breaks_rule(name), "column_rule").when(F.col("id_stored"), "duplicate_key")
                                     .when(~F.col("case_known"), "unknown_case")))

    result = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), "id", "reason")
                                            for name, rows in checked.items()])
    store.append("load_log", result.groupBy("table_name").agg(
        F.count("*").alias("total"), F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count("reason").alias("rejected")).withColumn("load", F.lit(load)))
    return result

