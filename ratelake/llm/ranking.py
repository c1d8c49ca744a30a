"""Running totals within a key that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key summed in one task.
PART_ROWS = 50_000


def total_before(frame: DataFrame, key: str, value: Column, order: Column, rows: int) -> DataFrame:
    """``frame`` with ``before``: the sum of ``value`` over the earlier rows of the same non-null ``key``.

    Rows are ordered by a hash of ``order``. Each key is split by that hash into parts, as many as ``rows``, the
    number of rows in ``frame``, calls for; totals of the parts are added to the running total within a part.
    """
    parts = rows // PART_ROWS + 1
    place = F.xxhash64(order)
    split = frame.withColumns({"_place": place, "_value": value}).withColumn(
        "_part", F.floor((F.col("_place").cast("double") / 2.0**64 + 0.5) * parts).cast("int")
    )
    ahead = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(key, "_part").agg(F.sum("_value").alias("_sum"))
    starts = starts.select(key, "_part", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_part").orderBy("_place", order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        split.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, [key, "_part"])
        .withColumn("before", F.col("_start") + F.col("_within"))
        .drop("_place", "_value", "_part", "_within", "_start")
    )
