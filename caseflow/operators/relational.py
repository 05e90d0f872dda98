"""Generic table operators: latest row per key, keyed lookup and update, appends.

All of them are plain DataFrame plans, so Catalyst keeps column pruning and filter
pushdown into the scans below them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.predicates import c, ntz

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first in ``order`` (give descending columns for newest).

    Planned as a window ``row_number() = 1``. Spark runs a partial group limit before
    the shuffle, so each task forwards at most one row per key and a hot key does not
    flood one reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str, table_key: str | None = None,
                  found_col: str = "found") -> DataFrame:
    """Left-join a table of keys to ``table``; ``found`` tells whether a row exists.

    ``table`` must be unique on its key (a primary key), so each key keeps one row.
    """
    table_key = table_key or key
    marked = table.withColumn("_found", F.lit(True))
    if table_key != key:
        marked = marked.withColumnRenamed(table_key, key)
    joined = keys.join(marked, on=key, how="left")
    return joined.withColumn(found_col, F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def keyed_update(table: DataFrame, changes: DataFrame, key: str,
                 columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``columns`` of the rows whose key appears in ``changes``.

    ``changes`` holds at most one row per key. Matched rows take the new values, nulls
    included; other rows keep theirs. Keys with no row in ``table`` are never inserted:
    they come back as the second result, the rejects. A change set that is proven small
    (a claim of a few cases) is one that Spark can broadcast by its size.
    """
    renamed = (changes.select(
        c(key).alias(key), *[c(col).alias(f"_new_{col}") for col in columns],
        F.lit(True).alias("_matched")))
    joined = table.join(renamed, on=key, how="left")
    updated = joined.select(
        *[F.when(F.col("_matched"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name)
          if name in columns else F.col(name)
          for name in table.columns])
    rejects = changes.join(table.select(key), on=key, how="left_anti")
    return updated, rejects


def dense_ids(df: DataFrame, order: Sequence[Column], start_after: Column | int = 0,
              id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (a total order), plus ``start_after``.

    Runs on every partition: a global sort range-partitions the rows, each row takes its
    position inside its partition from ``monotonically_increasing_id`` (partition number
    in the upper bits, position in the lower 33), and a per-partition offset table of one
    row per partition is broadcast back. The sorted rows are checkpointed first so that
    the counts and the numbering see the same partitions.
    """
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = (df.orderBy(*order)
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
                  .checkpoint())
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid",
        (F.sum("_rows").over(Window.orderBy("_pid")) - F.col("_rows")).alias("_offset"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.join(F.broadcast(offsets), on="_pid")
                    .withColumn(id_col, (start + F.col("_offset") + position + 1).cast("bigint"))
                    .drop("_mid", "_pid", "_offset"))


class NextId:
    """Default for an integer id column: the table's current maximum plus the row's rank."""

    def __init__(self, order: Sequence[str]):
        self.order = list(order)


NOW = object()
"""Default marker: the insert time passed to ``insert_with_defaults``."""

UUID = object()
"""Default marker: a new random UUID text per row."""


def insert_with_defaults(table: DataFrame, rows: DataFrame, defaults: dict, now) -> DataFrame:
    """The new rows of an insert, with every column of ``table``.

    Columns present in ``rows`` are kept as given, an explicit null included. Omitted
    columns take their default: a constant, ``NOW`` (the ``now`` literal), ``UUID`` or
    ``NextId(order)`` (the largest existing id plus the rank of the row in ``order``,
    numbered without a single-task sort). Columns without a default are null.
    """
    out = rows
    for field in table.schema.fields:
        name = field.name
        if name in rows.columns:
            continue
        default = defaults.get(name)
        if isinstance(default, NextId):
            top = table.agg(F.coalesce(F.max(name), F.lit(0)).alias("_top"),
                            F.lit(1).alias("_k"))
            out = (dense_ids(out, [F.col(c) for c in default.order], id_col="_rank")
                   .withColumn("_k", F.lit(1)).join(F.broadcast(top), on="_k")
                   .withColumn(name, (F.col("_top") + F.col("_rank")).cast(field.dataType))
                   .drop("_k", "_top", "_rank"))
        elif default is NOW:
            out = out.withColumn(name, ntz(now).cast(field.dataType))
        elif default is UUID:
            out = out.withColumn(name, F.expr("uuid()").cast(field.dataType))
        else:
            out = out.withColumn(name, F.lit(default).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])
