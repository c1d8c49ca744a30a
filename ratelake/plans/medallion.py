"""The chained run: ingest, Silver and Gold as one Spark application.

Each layer writes only after its gates; a series that fails a layer stops
there and keeps its earlier outputs, while other series go on.  The run
report says, per series, how far it got and why it stopped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.plans.bronze_job import run_ingest, read_bronze
from ratelake.plans.gold_job import GoldResult, run_gold
from ratelake.plans.layers import LayerStore, write_table
from ratelake.plans.silver_job import SilverResult, read_silver, run_silver
from ratelake.sources.tables import BRONZE_SCHEMA
from ratelake.spec import GoldRules, IngestRules, SilverRules

RUN_COLUMNS = [
    "series_id", "current_load_id", "bronze_rows", "silver_rows", "monthly_rows", "annual_rows",
    "failed_layer", "failed_gate",
]


@dataclass
class RunResult:
    report: DataFrame
    silver: SilverResult
    gold: GoldResult


def run_medallion(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    bronze_log: DataFrame,
    store: LayerStore,
    loaded_at: dt.datetime | None = None,
    ingest_rules: IngestRules = IngestRules(),
    silver_rules: SilverRules = SilverRules(),
    gold_rules: GoldRules = GoldRules(),
    raise_on_failure: bool = False,
) -> RunResult:
    """Run all layers.  ``requests`` carries the run's windows; ``bronze_log`` the loads so far.

    Running it again on one store changes nothing.  With ``raise_on_failure`` a layer that rejects a series
    stops the run with an error, after that layer is written.
    """
    cols = [c.split()[0] for c in BRONZE_SCHEMA.split(", ")]
    run_ingest(spark, requests, responses, store, existing_bronze=bronze_log, loaded_at=loaded_at, rules=ingest_rules)
    # The outside log may already hold what an earlier run of this store appended: copies, which the layers count once.
    bronze = bronze_log.select(*cols).unionByName(read_bronze(spark, store).select(*cols))

    silver = run_silver(spark, bronze, store, silver_rules, raise_on_failure)
    passed = silver.verdict.where("passed").select("series_id")
    silver_rows = read_silver(spark, store).join(passed, "series_id", "left_semi")
    gold = run_gold(spark, silver_rows, store, gold_rules, raise_on_failure)

    sv = silver.verdict.select(
        "series_id",
        F.col("passed").alias("s_ok"),
        F.col("failed_gate").alias("s_gate"),
        F.col("silver_rows"),
    )
    gv = gold.verdict.select(
        "series_id", F.col("passed").alias("g_ok"), F.col("failed_gate").alias("g_gate"),
        F.col("monthly_rows").alias("g_m"), F.col("annual_rows").alias("g_a"),
    )
    loads = silver.loads.select("series_id", F.col("load_id").alias("current_load_id"), F.col("records").alias("bronze_rows"))
    j = loads.join(sv, "series_id", "left").join(gv, "series_id", "left")
    s_ok = F.coalesce(F.col("s_ok"), F.lit(True))
    g_ok = F.coalesce(F.col("g_ok"), F.lit(True))
    report = j.select(
        "series_id",
        "current_load_id",
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.when(s_ok, F.col("silver_rows")).cast("bigint").alias("silver_rows"),
        F.when(s_ok & g_ok, F.coalesce("g_m", F.lit(0))).cast("bigint").alias("monthly_rows"),
        F.when(s_ok & g_ok, F.coalesce("g_a", F.lit(0))).cast("bigint").alias("annual_rows"),
        F.when(~s_ok, F.lit("silver")).when(~g_ok, F.lit("gold")).alias("failed_layer"),
        F.when(~s_ok, F.col("s_gate")).when(~g_ok, F.col("g_gate")).alias("failed_gate"),
    )
    path = store.path("run_report")
    write_table(report, path)
    return RunResult(report=spark.read.parquet(path).select(*RUN_COLUMNS), silver=silver, gold=gold)
