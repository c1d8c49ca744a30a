"""Silver job: type, clean and enrich each series' current Bronze load, gated.

1. The current load of every series is typed and staged once (a written table cuts
   the lineage, so a lost executor recomputes from it, not from the whole log).
2. All six Silver gates are evaluated in one audit and the report is written.
3. Only then are the passing series written, each in date order, replacing
   their previous rows in every year.  Failing series keep their previous
   output, and their rejected records go to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.errors import QualityGateError
from ratelake.operators.loads import current_load_records, current_loads
from ratelake.operators.quality import series_quality_report, silver_audit, silver_verdict
from ratelake.operators.typed import require_columns, silver_clean, type_records, unparseable_values
from ratelake.plans.layers import SILVER_SCHEMA, LayerStore, Staging, overwrite_series, read_layer, write_table
from ratelake.spec import SilverRules

SILVER_OUTPUT = ["series_id", "data", "valor", "ano", "mes", "ano_mes", "dia_semana"]


def gated_silver(current_records: DataFrame, verdict: DataFrame) -> DataFrame:
    """Cleaned rows of the series whose verdict passed."""
    passing = verdict.where("passed").select("series_id")
    return silver_clean(current_records).join(passing, "series_id", "left_semi")


@dataclass
class SilverResult:
    """Outcome of a Silver run; the DataFrames read the tables the run wrote."""

    written_series: int
    failed_series: int
    written_rows: int
    verdict: DataFrame  # series_id, passed, failed_gate, failed_observed, silver_rows
    report: DataFrame  # the six gates per series
    loads: DataFrame  # series_id, load_id, records: each series' current load

    def rows_per_series(self) -> DataFrame:
        """Rows written per passing series."""
        return self.verdict.where("passed").select("series_id", "silver_rows")


def run_silver(
    spark: SparkSession,
    bronze: DataFrame,
    store: LayerStore,
    rules: SilverRules = SilverRules(),
    raise_on_failure: bool = False,
) -> SilverResult:
    """Run the Silver layer over every series' current load in ``bronze``."""
    require_columns(bronze)
    staging = Staging(spark, store)
    newest = staging.write(current_loads(bronze), "silver_newest")
    current = staging.write(type_records(current_load_records(bronze, newest)), "silver_current")
    judged = store.staging("silver_loads")
    records = current.groupBy("series_id").agg(F.count("record_no").alias("records"))
    write_table(newest.select("series_id", "load_id").join(records, "series_id", "left"), judged)

    # The audit, one row per series, is kept in this run's own folder: verdict and report are derived from it, and
    # the result stays readable after a later run replaces the published report.
    audited = store.staging("silver_audit")
    write_table(silver_audit(current, rules), audited)
    audit = spark.read.parquet(audited)
    verdict = silver_verdict(audit, rules)
    write_table(series_quality_report(audit, rules), store.silver_report)
    write_table(verdict, store.silver_verdict)

    overwrite_series(
        gated_silver(current, verdict).select(*SILVER_OUTPUT),
        store.silver,
        ["data"],
        written=verdict.where("passed AND silver_rows > 0"),
        staging=staging,
    )
    failing = verdict.where("NOT passed").select("series_id")
    write_table(unparseable_values(current.join(failing, "series_id", "left_semi")), store.silver_rejects)
    staging.clear()

    s = verdict.agg(
        F.count_if("passed").alias("ok"),
        F.count_if(~F.col("passed")).alias("bad"),
        F.sum(F.when(F.col("passed"), F.col("silver_rows"))).alias("rows"),
    ).first()
    result = SilverResult(
        written_series=int(s["ok"] or 0),
        failed_series=int(s["bad"] or 0),
        written_rows=int(s["rows"] or 0),
        verdict=verdict,
        report=series_quality_report(audit, rules),
        loads=spark.read.parquet(judged),
    )
    if raise_on_failure and result.failed_series:
        sample = verdict.where("NOT passed").orderBy("series_id").limit(20).collect()
        raise QualityGateError(
            "silver", [(r["series_id"], r["failed_gate"], r["failed_observed"]) for r in sample], result.failed_series
        )
    return result


def read_silver(spark: SparkSession, store: LayerStore, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """The Silver table as written, columns in output order.

    With a first or last year, both included, only the stored data of those years is read.
    """
    silver = read_layer(spark, store.silver, SILVER_SCHEMA).select(*SILVER_OUTPUT)
    if first_year is not None:
        silver = silver.where(F.col("ano") >= first_year)
    return silver if last_year is None else silver.where(F.col("ano") <= last_year)
