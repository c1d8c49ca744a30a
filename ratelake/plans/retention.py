"""Clearing the append-only Bronze log of loads that no current result needs.

Every reload of a window repeats what earlier loads brought, so the log grows though its results hardly change. A load stays if it is its
series' current load, its latest good one, or the source of any value in the merged history. The others go to an archive first. What stays is
written to a folder of its own, and the log itself is never touched: a run that stops half-way has lost nothing, and the caller switches
to the new folder when the run has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.loads import current_loads, distinct_records, merge_latest_observations, passing_loads
from ratelake.plans.layers import LayerStore, Staging, table_exists, write_table


def judge_loads(bronze: DataFrame, passing: DataFrame) -> DataFrame:
    """One row per load: its size, what it is needed for, and whether it is ``kept``.

    ``passing`` lists the loads that pass every Silver gate on their own.
    """
    load = ["series_id", "load_id"]
    good = bronze.join(passing, load, "left_semi")

    def winners(log: DataFrame, name: str) -> DataFrame:
        return merge_latest_observations(log).groupBy(*load).agg(F.count("*").alias(name))

    def marked(log: DataFrame, name: str) -> DataFrame:
        return current_loads(log).select(*load, F.lit(True).alias(name))

    flags, counts = ["current", "last_good"], ["winning_values", "good_values"]
    loads = bronze.groupBy(*load).agg(F.count("*").alias("rows"), F.count_distinct("record_no").alias("records"))
    for log, flag, count in zip((bronze, good), flags, counts):
        loads = loads.join(marked(log, flag), load, "left").join(winners(log, count), load, "left")
    loads = loads.fillna(False, flags).fillna(0, counts)
    return loads.select("load_id", "series_id", "rows", "records", *flags, *counts).withColumn(
        "kept", F.expr("current OR last_good OR winning_values > 0 OR good_values > 0")
    )


def clear_log(spark: SparkSession, bronze: DataFrame, store: LayerStore, target: str) -> DataFrame:
    """Archive the loads that nothing needs, write the others to ``target``, each record once, and return the verdict on each load.

    ``target`` is a folder not in use. Loads that an earlier, stopped run has archived are not archived again.
    """
    staging = Staging(spark, store)
    passing = staging.write(passing_loads(distinct_records(bronze)), "passing")
    report = store.staging("retention")
    write_table(judge_loads(bronze, passing), report)
    loads = spark.read.parquet(report)

    gone = loads.where("NOT kept").select("load_id")
    if table_exists(spark, store.archive):
        gone = staging.write(gone.join(spark.read.parquet(store.archive).select("load_id"), "load_id", "left_anti"), "gone")
    write_table(distinct_records(bronze.join(gone, "load_id", "left_semi")), store.archive, mode="append")
    write_table(distinct_records(bronze.join(loads.where("kept").select("load_id"), "load_id", "left_semi")), target, mode="error")
    staging.clear()
    return loads
