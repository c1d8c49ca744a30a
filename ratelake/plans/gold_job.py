"""Gold job: monthly and annual rates from Silver, published per series only
when both Gold gates pass.

Monthly and annual rollups are staged first, both gates are evaluated and the
report written, and only then are the two tables written for passing series:
the monthly table ordered by first observed date and the annual table by year,
within each series.  A failing series keeps its previous Gold output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.errors import QualityGateError
from ratelake.operators.quality import gold_audit, gold_quality_report, gold_verdict
from ratelake.operators.rollups import ANNUAL_COLUMNS, MONTHLY_COLUMNS, annual_rollup, gold_rows, monthly_rollup
from ratelake.plans.layers import ANNUAL_SCHEMA, MONTHLY_SCHEMA, LayerStore, Staging, overwrite_series, read_layer, write_table
from ratelake.spec import GoldRules


def gated_gold(monthly: DataFrame, annual: DataFrame, verdict: DataFrame) -> DataFrame:
    """Long Gold rows (month and year grain) of the series whose verdict passed."""
    passing = verdict.where("passed").select("series_id")
    return gold_rows(monthly, annual).join(passing, "series_id", "left_semi")


def with_year(monthly: DataFrame) -> DataFrame:
    """Monthly rows with the year that they are stored under."""
    return monthly.withColumn("ano", F.substring("ano_mes", 1, 4).cast("int"))


@dataclass
class GoldResult:
    """Outcome of a Gold run."""

    published_series: int
    failed_series: int
    monthly_rows: int
    annual_rows: int
    verdict: DataFrame  # series_id, passed, failed_gate, failed_observed, monthly_rows, annual_rows
    report: DataFrame


def run_gold(
    spark: SparkSession,
    silver: DataFrame,
    store: LayerStore,
    rules: GoldRules = GoldRules(),
    raise_on_failure: bool = False,
) -> GoldResult:
    """Run the Gold layer over ``silver`` (the rows of series that passed Silver)."""
    staging = Staging(spark, store)
    monthly = staging.write(monthly_rollup(silver), "gold_monthly")
    annual = staging.write(annual_rollup(silver), "gold_annual")

    audited = store.staging("gold_audit")
    write_table(gold_audit(monthly, annual, rules), audited)
    audit = spark.read.parquet(audited)
    verdict = gold_verdict(audit, rules)
    write_table(gold_quality_report(audit, rules), store.gold_report)
    write_table(verdict, store.gold_verdict)

    passing = verdict.where("passed").select("series_id")
    overwrite_series(
        with_year(monthly.join(passing, "series_id", "left_semi").select(*MONTHLY_COLUMNS)),
        store.gold_monthly,
        ["data_inicio"],
        written=passing,
        staging=staging,
    )
    overwrite_series(
        annual.join(passing, "series_id", "left_semi").select(*ANNUAL_COLUMNS),
        store.gold_annual,
        ["ano"],
        written=passing,
        staging=staging,
    )
    staging.clear()

    s = verdict.agg(
        F.count_if("passed").alias("ok"),
        F.count_if(~F.col("passed")).alias("bad"),
        F.sum(F.when(F.col("passed"), F.col("monthly_rows"))).alias("m"),
        F.sum(F.when(F.col("passed"), F.col("annual_rows"))).alias("a"),
    ).first()
    result = GoldResult(
        published_series=int(s["ok"] or 0),
        failed_series=int(s["bad"] or 0),
        monthly_rows=int(s["m"] or 0),
        annual_rows=int(s["a"] or 0),
        verdict=verdict,
        report=gold_quality_report(audit, rules),
    )
    if raise_on_failure and result.failed_series:
        sample = verdict.where("NOT passed").orderBy("series_id").limit(20).collect()
        raise QualityGateError(
            "gold", [(r["series_id"], r["failed_gate"], r["failed_observed"]) for r in sample], result.failed_series
        )
    return result


def read_gold(spark: SparkSession, store: LayerStore) -> tuple[DataFrame, DataFrame]:
    """The monthly and annual Gold tables as written."""
    m = read_layer(spark, store.gold_monthly, MONTHLY_SCHEMA).select(*MONTHLY_COLUMNS)
    a = read_layer(spark, store.gold_annual, ANNUAL_SCHEMA).select(*ANNUAL_COLUMNS)
    return m, a
