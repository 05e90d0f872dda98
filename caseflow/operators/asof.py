"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no native as-of join, and a join on the key followed by a filter on time
would emit every (left, right) pair of a key: quadratic for a hot key. Instead:

1. Left and right rows are unioned and split by key and time bucket. Inside a bucket a
   window carries the last right row forward to each left row. A hot key is spread over
   as many tasks as it has buckets.
2. For left rows whose bucket has no earlier right row, the latest right row of any
   earlier bucket comes from a per-(key, bucket) maximum (a partial aggregate) carried
   forward by a window over the few bucket rows of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_order: Sequence[str], right_values: Sequence[str],
                bucket: str = "month", out: str = "asof") -> DataFrame:
    """``left`` plus a struct column ``out`` holding the latest right row's values.

    The latest right row has the greatest (``right_time``, *right_order*) among rows with
    ``right_time <= left_time``; ``out`` is null when there is none. ``left`` needs a
    unique ``_left_id`` column.
    """
    value = F.struct(F.col(right_time).alias("_t"), *[F.col(c) for c in right_order],
                     *[F.col(c) for c in right_values])
    rights = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_ts"), F.lit(0).alias("_side"),
        F.lit(None).cast(left.schema["_left_id"].dataType).alias("_left_id"),
        value.alias("_value"))
    lefts = left.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(left_time).alias("_ts"), F.lit(1).alias("_side"),
        "_left_id", F.lit(None).cast(rights.schema["_value"].dataType).alias("_value"))
    events = rights.unionByName(lefts).withColumn("_bucket", F.date_trunc(bucket, "_ts"))

    # 1. Latest right row within the left row's own bucket.
    within = Window.partitionBy("_key", "_bucket").orderBy(
        "_ts", "_side", "_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = (events.withColumn("_in", F.last("_value", ignorenulls=True).over(within))
                 .where(F.col("_side") == 1)
                 .select("_left_id", "_key", "_bucket", "_in"))

    # 2. Latest right row of the buckets before it.
    per_bucket = events.groupBy("_key", "_bucket").agg(F.max("_value").alias("_max"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_max").over(earlier)).drop("_max")

    matched = (in_bucket.join(carried, on=["_key", "_bucket"], how="left")
               .select("_left_id", F.coalesce("_in", "_carry").alias("_v")))
    fields = [F.col("_v._t").alias(right_time)] + [F.col(f"_v.{c}").alias(c)
                                                   for c in list(right_order) + list(right_values)]
    result = matched.select("_left_id", F.when(F.col("_v").isNotNull(), F.struct(*fields))
                            .alias(out))
    return left.join(result, on="_left_id", how="left")
