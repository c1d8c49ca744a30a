"""Named queries over a landing zone: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``rate_series``, ``fetch_requests``, ``fetch_responses`` and
``bronze_observations`` as ``<root>/<name>.parquet``.  Queries that represent
a job run it into a fresh folder under the cluster's shared checkpoint folder
and return what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import analytics, asof, ingest, loads, quality, rollups, sketches, typed, vintages
from ratelake.plans.gold_job import gated_gold, read_gold, run_gold
from ratelake.plans.gold_update import update_gold
from ratelake.plans.layers import Staging, new_run_store, write_table
from ratelake.plans.medallion import run_medallion
from ratelake.plans.retention import clear_log
from ratelake.plans.silver_job import SILVER_OUTPUT, gated_silver, read_silver, run_silver
from ratelake.sources.tables import REQUESTS_SCHEMA, RateTables

# Base location of the statistics service; {series} is the series number.
DEFAULT_BASE_URL = "https://api.example.org/series/{series}/values"

# Fixed load time of loads appended to an empty log, so reruns give the same layers.
RUN_LOADED_AT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


# ----------------------------------------------------------------- building blocks


def _t(spark: SparkSession, root: str) -> RateTables:
    return RateTables(spark, root)


def _current(spark, root) -> DataFrame:
    return loads.current_load_records(_t(spark, root).bronze)


def _clean(spark, root) -> DataFrame:
    return typed.silver_clean(_current(spark, root))


def _audit(spark, root) -> DataFrame:
    return quality.silver_audit(_current(spark, root))


def _silver(spark, root) -> DataFrame:
    """Silver rows of passing series, as the Silver job writes them (without writing)."""
    cur = _current(spark, root)
    return gated_silver(cur, quality.silver_verdict(quality.silver_audit(cur))).select(*SILVER_OUTPUT)


def _monthly(spark, root) -> DataFrame:
    return rollups.monthly_rollup(_silver(spark, root))


def _annual(spark, root) -> DataFrame:
    return rollups.annual_rollup(_silver(spark, root))


def _parsed(spark, root) -> DataFrame:
    return ingest.landed_responses(_t(spark, root).responses)


def _audit_ingest(spark, root) -> DataFrame:
    return ingest.bronze_request_audit(_parsed(spark, root), _t(spark, root).requests)


def _latest(spark, root) -> DataFrame:
    return loads.merge_latest_observations(_t(spark, root).bronze)


# ----------------------------------------------------------------- Gold analyses


def monthly_rollup(spark, root):
    return _monthly(spark, root)


def annual_rollup(spark, root):
    return _annual(spark, root)


def month_over_month(spark, root):
    m = rollups.monthly_rollup(_silver(spark, root))
    return rollups.month_over_month(m.drop("variacao_mensal_pp", "is_base_month")).select(
        "series_id", "ano_mes", "prev_ano_mes", "variacao_mensal_pp", "is_base_month"
    )


def compound_rate_by_series(spark, root):
    return rollups.compound_rate_by_series(_silver(spark, root))


def quarterly_rollup(spark, root):
    return rollups.quarterly_rollup(_silver(spark, root))


def monthly_annual_consistency(spark, root):
    s = _silver(spark, root)
    return rollups.monthly_annual_consistency(rollups.monthly_rollup(s), rollups.annual_rollup(s))


def _gold_audit(spark, root):
    s = _silver(spark, root)
    return quality.gold_audit(rollups.monthly_rollup(s), rollups.annual_rollup(s))


def gate_month_completeness(spark, root):
    return quality.single_gold_gate(_gold_audit(spark, root), "month_completeness")


def gate_annual_range(spark, root):
    return quality.single_gold_gate(_gold_audit(spark, root), "annual_range")


def select_annual_violations(spark, root):
    return quality.select_annual_violations(_annual(spark, root))


def gold_quality_report(spark, root):
    return quality.gold_quality_report(_gold_audit(spark, root))


def custom_period_aggregate(spark, root):
    """Monthly and yearly spread of daily rates, with a caller-style reducer set."""
    s = _silver(spark, root)
    reducers = {
        "observations": F.count("valor"),
        "min_valor": F.min("valor"),
        "max_valor": F.max("valor"),
        "stddev_valor": F.stddev_samp("valor"),
    }
    return rollups.period_aggregate(s, "month", reducers).unionByName(rollups.period_aggregate(s, "year", reducers))


def window_compound_rate(spark, root):
    return analytics.window_compound_rate(_silver(spark, root), _t(spark, root).requests)


def constant_rate_periods(spark, root):
    """Periods in which each series' rate stayed the same."""
    return analytics.constant_rate_periods(_silver(spark, root))


def refetch_plan(spark, root):
    """Windows to request again, one per hole in a series."""
    return analytics.refetch_plan(_latest(spark, root))


def robust_rate_outliers(spark, root):
    """Rates that pass the fixed range gate but stand out from their neighbours."""
    return analytics.robust_rate_outliers(_silver(spark, root))


def trailing_12m_compound(spark, root):
    return analytics.trailing_12m_compound(_monthly(spark, root))


def year_to_date_compound(spark, root):
    return analytics.year_to_date_compound(_silver(spark, root))


def monthly_cross_section(spark, root):
    return analytics.monthly_cross_section(_monthly(spark, root))


def monthly_coverage(spark, root):
    return analytics.monthly_coverage(_silver(spark, root))


def missing_weekdays(spark, root):
    return analytics.missing_weekdays(_silver(spark, root))


def top_series_by_annual_rate(spark, root):
    return analytics.top_series_by_annual_rate(_annual(spark, root))


def catalog_monthly_report(spark, root):
    return analytics.catalog_monthly_report(_monthly(spark, root), _t(spark, root).catalog)


# ----------------------------------------------------------------- Silver steps and gates


def bronze_current_load(spark, root):
    return _current(spark, root)


def type_dates(spark, root):
    return typed.type_dates(_t(spark, root).bronze)


def type_values(spark, root):
    return typed.type_values(_t(spark, root).bronze)


def drop_incomplete(spark, root):
    t = typed.drop_incomplete(typed.type_records(_current(spark, root)))
    return t.select("series_id", "load_id", "record_no", "data", "valor")


def silver_clean(spark, root):
    return _clean(spark, root)


def unparseable_values(spark, root):
    return typed.unparseable_values(_current(spark, root))


def gate_date_format(spark, root):
    return quality.single_gate(_audit(spark, root), "date_format")


def gate_null_ratio(spark, root):
    return quality.null_ratio_gate(_audit(spark, root))


def gate_value_range(spark, root):
    return quality.single_gate(_audit(spark, root), "value_range")


def gate_allowed_years(spark, root):
    return quality.single_gate(_audit(spark, root), "allowed_years")


def gate_unique_dates(spark, root):
    return quality.single_gate(_audit(spark, root), "unique_dates")


def gate_max_gap(spark, root):
    return quality.single_gate(_audit(spark, root), "max_gap")


def series_quality_report(spark, root):
    return quality.series_quality_report(_audit(spark, root))


def value_range_violations(spark, root):
    return quality.value_range_violations(_clean(spark, root))


def unexpected_years(spark, root):
    return quality.unexpected_years(_clean(spark, root))


def duplicate_dates(spark, root):
    return quality.duplicate_dates(_clean(spark, root))


def date_gaps(spark, root):
    return quality.date_gaps(_clean(spark, root))


def series_extremes(spark, root):
    return quality.series_extremes(_clean(spark, root))


def weekend_observations(spark, root):
    return quality.weekend_observations(_clean(spark, root))


def gate_required_columns(spark, root):
    """Per series of both Bronze feeds: does its current load have the date and value columns?"""
    t = _t(spark, root)
    return loads.gate_required_columns(t.bronze, "bronze_observations").unionByName(
        loads.gate_stored_fields(t.records, "bronze_records")
    )


# ----------------------------------------------------------------- ingest


def request_urls(spark, root, base: str = DEFAULT_BASE_URL):
    return ingest.request_urls(_t(spark, root).requests, base)


def weekday_count(spark, root):
    return ingest.request_windows(_t(spark, root).requests).select(
        "request_id", "window_start", "window_end", "weekdays"
    )


def expected_row_bounds(spark, root):
    return ingest.expected_row_bounds(_t(spark, root).requests).drop("series_id")


def source_json_records(spark, root):
    return ingest.source_json_records(_parsed(spark, root))


def gate_non_empty(spark, root):
    return ingest.gate_non_empty(_parsed(spark, root))


def gate_payload_columns(spark, root):
    return ingest.gate_payload_columns(_parsed(spark, root))


def gate_row_count(spark, root):
    return ingest.gate_row_count(_parsed(spark, root), _t(spark, root).requests)


def bronze_request_audit(spark, root):
    return _audit_ingest(spark, root).select(
        "request_id", "series_id", "http_status", "records", "lower_bound", "upper_bound", "outcome"
    )


def quarantine_bad_payloads(spark, root):
    return ingest.quarantine_bad_payloads(_audit_ingest(spark, root))


def request_retry_outcome(spark, root):
    t = _t(spark, root)
    return ingest.request_retry_outcome(t.requests, t.responses, t.bronze)


# ----------------------------------------------------------------- Bronze log


def merge_latest_observations(spark, root):
    return _latest(spark, root)


def revised_observations(spark, root):
    return loads.revised_observations(_t(spark, root).bronze)


def late_loads(spark, root):
    t = _t(spark, root)
    return loads.late_loads(t.bronze, t.requests)


def monthly_rate_vintages(spark, root):
    """Every version of each monthly rate, with the time in which it was in force."""
    return vintages.monthly_rate_vintages(_t(spark, root).bronze)


def rate_known_at_request(spark, root):
    """The monthly rates known when each request was sent, and their revision since."""
    t = _t(spark, root)
    store = new_run_store(spark, "vintages")
    staging = Staging(spark, store)
    # Stored, as Spark then knows their size: few loads are sent to the log, instead of shuffling it to meet them.
    passing = staging.write(loads.passing_loads(loads.distinct_records(t.bronze)), "passing")
    # Stored, as the versions are read both to find those in force and the latest ones.
    path = store.path("gold/vintages")
    write_table(vintages.monthly_rate_vintages(t.bronze, passing), path)
    staging.clear()
    return asof.rates_known_at_request(t.requests, spark.read.parquet(path))


def load_history_summary(spark, root):
    return loads.load_history_summary(_t(spark, root).bronze)


def restart_duplicate_rows(spark, root):
    return loads.restart_duplicate_rows(_t(spark, root).bronze)


def orphan_series(spark, root):
    t = _t(spark, root)
    return loads.orphan_series(t.catalog, t.requests, t.bronze)


def approx_rate_quantiles(spark, root):
    return analytics.approx_rate_quantiles(_latest(spark, root))


def catalog_unit_profile(spark, root):
    """Catalogue labels normalised, beside the observed scale of each series' rates."""
    return analytics.catalog_unit_profile(_t(spark, root).catalog, _latest(spark, root))


def approx_distinct_dates(spark, root):
    return analytics.approx_distinct_dates(_t(spark, root).bronze)


# ----------------------------------------------------------------- jobs


def silver_transform_job(spark, root):
    """Run the Silver job into a fresh store and return the Silver rows it wrote."""
    store = new_run_store(spark, "silver")
    run_silver(spark, _t(spark, root).bronze, store)
    return read_silver(spark, store)


def silver_year_slice(spark, root, first_year: int = 2022, last_year: int = 2023):
    """Silver rows of all series in a range of years, both included, read from the stored years alone."""
    store = new_run_store(spark, "years")
    run_silver(spark, _t(spark, root).bronze, store)
    return read_silver(spark, store, first_year, last_year)


def incremental_gold_months(spark, root):
    """Gold kept current as each series' newest good load arrives; return the months that this changes.

    The loads that pass every Silver gate on their own count.  All but the newest of each series are there first.
    """
    bronze = _t(spark, root).bronze
    store = new_run_store(spark, "months")
    staging = Staging(spark, store)
    passing = staging.write(loads.passing_loads(loads.distinct_records(bronze)), "passing")
    # Merging counts restart copies once, so the log is read as it is.
    good = bronze.join(passing, ["series_id", "load_id"], "left_semi")
    newest = staging.write(loads.current_loads(good).select("series_id", "load_id"), "newest")
    update_gold(spark, good.join(newest, ["series_id", "load_id"], "left_anti"), store)
    return update_gold(spark, good.join(newest, ["series_id", "load_id"], "left_semi"), store)


def feed_reconciliation_job(spark, root):
    """Merge both Bronze feeds into one stored history; return it with what each feed says."""
    t = _t(spark, root)
    path = new_run_store(spark, "feeds").path("silver/both_feeds")
    write_table(loads.reconcile_feeds(t.bronze, t.records), path)
    return spark.read.parquet(path)


def bronze_retention_job(spark, root):
    """Clear a copy of the Bronze log of loads that nothing needs; return the verdict on each load."""
    store = new_run_store(spark, "retention")
    return clear_log(spark, _t(spark, root).bronze, store, store.bronze)


def period_rate_sketches(spark, root):
    """Quantiles of the daily rates of all series over every range of months, from stored monthly sketches."""
    path = new_run_store(spark, "sketches").path("gold/rate_sketches")
    write_table(sketches.monthly_sketches(_silver(spark, root)), path)
    return sketches.period_quantiles(spark.read.parquet(path))


def _published_gold(spark, bronze, store):
    _, gold = _run_layers(spark, bronze, store)
    m, a = read_gold(spark, store)
    return gated_gold(m, a, gold.verdict)


def _run_layers(spark, bronze, store):
    silver = run_silver(spark, bronze, store)
    passed = silver.verdict.where("passed").select("series_id")
    return silver, run_gold(spark, read_silver(spark, store).join(passed, "series_id", "left_semi"), store)


def gold_aggregate_job(spark, root):
    """Run Silver then Gold into a fresh store; return the published Gold rows, long form."""
    return _published_gold(spark, _t(spark, root).bronze, new_run_store(spark, "gold"))


def annual_series_gold_job(spark, root):
    """Silver and Gold for the series quoted per year, on their daily rates; return the published Gold rows."""
    t = _t(spark, root)
    return _published_gold(spark, analytics.annual_as_daily(t.bronze, t.catalog), new_run_store(spark, "annual"))


def medallion_run_job(spark, root):
    """Run ingest, Silver and Gold in sequence; return the per-series run report."""
    t = _t(spark, root)
    store = new_run_store(spark, "medallion")
    newest = t.bronze.agg(F.max("loaded_at")).first()[0]
    after = RUN_LOADED_AT if newest is None else newest.astimezone(dt.timezone.utc) + dt.timedelta(seconds=1)
    return run_medallion(spark, t.requests, t.responses, t.bronze, store, loaded_at=after).report


# ----------------------------------------------------------------- reruns and layer history


def _bronze_file(root: str) -> str:
    return f"{root.rstrip('/')}/bronze_observations.parquet"


def silver_last_good_load(spark, root):
    """Each series' Silver as reruns leave it: its latest load that passed every gate."""
    return loads.last_good_silver(_t(spark, root).bronze)


def gold_from_last_good_silver(spark, root):
    """Gold rows computed from each series' last good Silver load."""
    s = loads.last_good_silver(_t(spark, root).bronze).drop("load_id")
    m, a = rollups.monthly_rollup(s), rollups.annual_rollup(s)
    return gated_gold(m, a, quality.gold_verdict(quality.gold_audit(m, a)))


def gated_overwrite_keeps_output(spark, root):
    """Two runs over the Bronze log: as it stood at an earlier time, then as it is now.

    A series that fails a gate in the second run keeps what the first run wrote.  One row per layer and series:
    its ``rows``, the run that wrote them (``written_by`` 1 or 2), and whether the second run left them
    ``unchanged``, compared by a hash of all their columns.
    """
    bronze = _t(spark, root).bronze
    store = new_run_store(spark, "rerun")
    cut = bronze.agg(F.percentile_approx("loaded_at", 0.5).alias("t")).first()["t"]

    def contents():
        monthly, annual = read_gold(spark, store)
        layers = {"silver": read_silver(spark, store), "gold_monthly": monthly, "gold_annual": annual}
        parts = [
            df.groupBy(F.lit(name).alias("layer"), "series_id").agg(
                F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("content")
            )
            for name, df in layers.items()
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    _run_layers(spark, bronze.where(F.col("loaded_at") <= F.lit(cut)), store)
    contents().write.parquet(store.path("first_contents"))
    first = spark.read.parquet(store.path("first_contents")).select("layer", "series_id", F.col("content").alias("earlier"))
    silver, gold = _run_layers(spark, bronze, store)
    rewritten = silver.verdict.where("passed").select(F.lit("silver").alias("layer"), "series_id")
    for name in ("gold_monthly", "gold_annual"):
        rewritten = rewritten.union(gold.verdict.where("passed").select(F.lit(name), "series_id"))
    return (
        contents()
        .join(first, ["layer", "series_id"], "left")
        .join(rewritten.withColumn("again", F.lit(2)), ["layer", "series_id"], "left")
        .select(
            "layer", "series_id", "rows", F.coalesce("again", F.lit(1)).alias("written_by"),
            F.coalesce(F.col("content") == F.col("earlier"), F.lit(False)).alias("unchanged"),
        )
    )


def layer_output_order(spark, root):
    """Run Silver and Gold, read the files back and check each series' file order.

    One row per (layer, series_id): rows written and whether they come back
    in the layer's order (date for Silver, first date for monthly Gold, year
    for annual Gold).
    """
    from pyspark.sql import Window

    store = new_run_store(spark, "order")
    _run_layers(spark, _t(spark, root).bronze, store)

    def check(path: str, layer: str, key: str):
        df = spark.read.parquet(path).select(
            F.col("series_id").cast("bigint").alias("series_id"), F.col(key).cast("string").alias("k"),
            F.input_file_name().alias("_f"), F.monotonically_increasing_id().alias("_pos"),
        )
        prev = F.lag("k").over(Window.partitionBy("_f", "series_id").orderBy("_pos"))
        return df.withColumn("_bad", F.coalesce(F.col("k") < prev, F.lit(False))).groupBy("series_id").agg(
            F.count(F.lit(1)).alias("rows"), (F.count_if("_bad") == 0).alias("in_order")
        ).select(F.lit(layer).alias("layer"), "series_id", "rows", "in_order")

    return (
        check(store.silver, "silver", "data")
        .unionByName(check(store.gold_monthly, "gold_monthly", "data_inicio"))
        .unionByName(check(store.gold_annual, "gold_annual", "ano"))
    )


# ----------------------------------------------------------------- streaming


def _run_stream(spark, root, kind: str):
    from ratelake.streaming import jobs as bs

    store = new_run_store(spark, f"stream-{kind}")
    stream = bs.bronze_stream(spark, _bronze_file(root), max_bytes_per_trigger=bs.BACKLOG_BYTES)
    if kind == "quality":
        q = bs.start_series_quality(stream, store.path("records"), store.path("report"), store.path("_cp"))
    elif kind == "typed":
        q = bs.start_typed_records(stream, store.path("typed"), store.path("quarantine"), store.path("_cp"))
    else:
        q = bs.start_latest_values(stream, store.path("latest"), store.path("monthly"), store.path("_cp"))
    q.awaitTermination()
    return store


def stream_bronze_to_silver(spark, root):
    from ratelake.streaming import read_typed_records

    return read_typed_records(spark, _run_stream(spark, root, "typed").path("typed"))


def stream_latest_values(spark, root):
    from ratelake.streaming import read_latest_values

    store = _run_stream(spark, root, "latest")
    return read_latest_values(spark, store.path("latest")).select("series_id", "data", "valor", "load_id", "loaded_at")


def stream_monthly_compound(spark, root):
    from ratelake.streaming import read_monthly

    return read_monthly(spark, _run_stream(spark, root, "monthly").path("monthly"))


def stream_series_quality(spark, root):
    """The six Silver gates per series, kept current while the log streams in."""
    from ratelake.streaming import read_series_quality

    return read_series_quality(spark, _run_stream(spark, root, "quality").path("report"))


def stream_silent_series(spark, root):
    """Silences of more than 12 days per series, kept current while the log streams in."""
    from ratelake.streaming import jobs, silence

    store = new_run_store(spark, "stream-silence")
    stream = jobs.bronze_stream(spark, _bronze_file(root), max_bytes_per_trigger=jobs.BACKLOG_BYTES)
    silence.start_silence_reports(stream, store.path("spans"), store.path("reports"), store.path("_cp")).awaitTermination()
    return silence.read_silences(spark, store.path("spans"))


def stream_rate_windows(spark, root):
    """Requests taken up as they arrive, each answered by its stored response; one row per request."""
    from ratelake.streaming import jobs, windows

    t = _t(spark, root)
    store = new_run_store(spark, "stream-windows")
    stream = jobs.table_stream(spark, f"{root.rstrip('/')}/fetch_requests.parquet", REQUESTS_SCHEMA, max_bytes_per_trigger=jobs.BACKLOG_BYTES)

    def stored_answers(due: DataFrame) -> DataFrame:
        return t.responses.join(due.select("request_id"), "request_id", "left_semi")

    windows.start_rate_windows(stream, stored_answers, store, store.path("_cp"), t.bronze).awaitTermination()
    return windows.read_window_report(spark, store)
