"""Operators over the append-only Bronze log of loads.

A load is one delivered response expanded to rows; ``load_id`` is the request
that delivered it and ``loaded_at`` its single append time.  A stopped append
that was restarted repeats rows exactly, so ``(load_id, record_no)`` identifies
a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.quality import silver_audit, silver_verdict
from ratelake.operators.typed import REQUIRED_COLUMNS, is_complete, silver_clean, type_records


def distinct_records(bronze: DataFrame) -> DataFrame:
    """One row per ``(load_id, record_no)``; restart copies collapse.

    Rows repeated by a restarted append are exact copies, so ``distinct``
    removes them with a hash aggregate, instead of sorting the log to pick one
    row per key.  Few rows are copies, and a small file holds millions of rows,
    so they are dealt out by load first: a task holds the records of its own
    loads, never those of whole files, and later steps that work load by load
    find them in place.
    """
    return dealt_out(bronze, "series_id", "load_id").distinct()


def dealt_out(records: DataFrame, *keys: str) -> DataFrame:
    """``records`` in as many partitions as shuffles have at most.

    The log compresses to a few bytes a record, so partitions merged up to a
    size in bytes would hold millions of records.
    """
    return records.repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def current_loads(bronze: DataFrame) -> DataFrame:
    """``(series_id, load_id, loaded_at)`` of each series' latest load.

    Latest by ``loaded_at``, ties to the greater ``load_id``.  Records are
    first reduced to one row per load by a hash aggregate (partial on each
    task); only that small table is searched for each series' maximum, and
    partial maxima per task keep a series with a large share of the loads
    from gathering in one place.
    """
    per_load = bronze.groupBy("series_id", "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    best = F.max(F.struct("loaded_at", "load_id")).alias("best")
    return per_load.groupBy("series_id").agg(best).select(
        "series_id", F.col("best.load_id").alias("load_id"), F.col("best.loaded_at").alias("loaded_at")
    )


def current_load_records(bronze: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Records of each series' current load, restart copies counted once.

    This is what a replace-on-write Bronze layer would hold now.  A series has
    one load here, so records are dealt out by series, once for the copies and
    for all later steps that work series by series.  ``current`` holds the
    current loads, if they are known already.
    """
    cur = (current_loads(bronze) if current is None else current).select("series_id", "load_id")
    rows = bronze.join(cur, ["series_id", "load_id"], "left_semi")
    return dealt_out(rows, "series_id").distinct().select("series_id", "load_id", "record_no", "data", "valor")


def load_history_summary(bronze: DataFrame) -> DataFrame:
    """Per series: loads, raw rows, distinct records, first and last append, current load."""
    per_load = bronze.groupBy("series_id", "load_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("record_no").alias("records"),
        F.max("loaded_at").alias("loaded_at"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return per_load.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("records").alias("records"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct("loaded_at", "load_id")).getField("load_id").alias("current_load_id"),
    )


def restart_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Loads whose rows were appended more than once, with their surplus rows."""
    per_load = bronze.groupBy("load_id").agg(
        F.first("series_id").alias("series_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_no").alias("records"),
    )
    return per_load.withColumn("surplus_rows", F.col("rows") - F.col("records")).where("surplus_rows > 0")


def _time_bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def late_loads(
    bronze: DataFrame, requests: DataFrame, late_after_seconds: int = 86400, bucket_seconds: int = 3600
) -> DataFrame:
    """Delay from request to append per load; flags late and overtaken loads.

    A load is overtaken when another load of its series was requested strictly
    later but appended earlier, i.e. when the earliest append among later
    requests precedes its own.  A hot series can hold millions of loads, so
    that suffix minimum is not taken over one window per series: loads are
    split into buckets of request time, each bucket takes the minimum over its
    own later requests, and the minimum over all later buckets comes from one
    row per bucket.
    """
    loads = bronze.groupBy("load_id").agg(
        F.first("series_id").alias("series_id"), F.max("loaded_at").alias("loaded_at")
    )
    req = requests.select(F.col("request_id").alias("load_id"), "requested_at")
    j = (
        loads.join(req, "load_id", "left")
        .withColumn("_req_us", F.unix_micros("requested_at"))
        .withColumn("_b", _time_bucket("requested_at", bucket_seconds))
    )
    # Latest first, so that each frame grows by its new rows only.
    requested = j.where(F.col("_b").isNotNull()).withColumn("_back", -F.col("_req_us"))
    later_in_bucket = Window.partitionBy("series_id", "_b").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    requested = requested.withColumn("_later_in_bucket", F.min("loaded_at").over(later_in_bucket)).drop("_back")
    j = requested.unionByName(j.where(F.col("_b").isNull()), allowMissingColumns=True)
    per_bucket = j.where(F.col("_b").isNotNull()).groupBy("series_id", "_b").agg(F.min("loaded_at").alias("_first"))
    later_buckets = Window.partitionBy("series_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("series_id", "_b", F.min("_first").over(later_buckets).alias("_later_buckets"))
    j = j.join(per_bucket, ["series_id", "_b"], "left")
    earliest_later_append = F.least("_later_in_bucket", "_later_buckets")
    delay = F.floor((F.unix_micros("loaded_at") - F.col("_req_us")) / F.lit(1_000_000)).cast("bigint")
    return j.select(
        "load_id",
        "series_id",
        "requested_at",
        "loaded_at",
        delay.alias("delay_seconds"),
        (delay > late_after_seconds).alias("late"),
        F.coalesce(
            F.col("_req_us").isNotNull() & (earliest_later_append < F.col("loaded_at")), F.lit(False)
        ).alias("overtaken"),
    )


def complete_load_records(bronze: DataFrame) -> DataFrame:
    """Typed records of all loads with a valid date and a value, one per load and date.

    Within a load a repeated date keeps the record with the greatest
    ``record_no``.  ``max_by`` keeps fixed-width buffers, so this runs as a
    hash aggregate.  Restart copies need no separate pass, since a copy has the
    same ``record_no`` and value.  Records are dealt out by series and date, so
    later steps that compare the loads of a date find them in place, and the
    log is shuffled once.
    """
    typed = type_records(bronze).where(is_complete()).select("series_id", "load_id", "record_no", "data", "valor", "loaded_at")
    typed = dealt_out(typed, "series_id", "data")
    return typed.groupBy("series_id", "load_id", "data").agg(
        F.max_by("valor", "record_no").alias("valor"),
        F.max("record_no").alias("record_no"),
        F.max("loaded_at").alias("loaded_at"),
    ).select("series_id", "load_id", "data", "valor", "record_no", "loaded_at")


def merge_latest_observations(bronze: DataFrame) -> DataFrame:
    """One observation per ``(series_id, data)``: the value of the latest load holding it.

    Latest by ``loaded_at`` then ``load_id``; dates absent from newer loads
    keep their older value.  A hot series' many reloads never gather in one
    place, as its dates are spread over all tasks.
    """
    recs = complete_load_records(bronze)
    best = F.max(F.struct("loaded_at", "load_id", "record_no", "valor")).alias("best")
    return recs.groupBy("series_id", "data").agg(best).select(
        "series_id",
        "data",
        F.col("best.valor").alias("valor"),
        F.col("best.load_id").alias("load_id"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


def as_log(records: DataFrame) -> DataFrame:
    """Records stored with the ``fields`` they came with, as rows of a log with columns ``data`` and ``valor``.

    A column takes the record's first field of exactly that name, and is null if there is none.
    """

    def first(name: str):
        return F.get(F.filter("fields", lambda f: f["name"] == name), F.lit(0))["value"].alias(name)

    return records.select("series_id", "load_id", "record_no", *map(first, REQUIRED_COLUMNS), "loaded_at")


def reconcile_feeds(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """One history of two feeds: each merged alone, then the value with the later ``loaded_at`` for each series and date.

    ``status`` tells whether both feeds 'agree', are in 'conflict', or only one has the date ('only_log',
    'only_records').  At equal times the log counts.
    """
    keys = ["series_id", "data"]
    log = merge_latest_observations(bronze).select(*keys, F.col("valor").alias("log_valor"), F.col("loaded_at").alias("_log_at"))
    other = merge_latest_observations(as_log(records)).select(*keys, F.col("valor").alias("records_valor"), F.col("loaded_at").alias("_records_at"))
    in_log, in_records = F.col("_log_at").isNotNull(), F.col("_records_at").isNotNull()
    from_log = in_log & (~in_records | (F.col("_log_at") >= F.col("_records_at")))
    status = (
        F.when(~in_records, "only_log").when(~in_log, "only_records")
        .when(F.col("log_valor") == F.col("records_valor"), "agree").otherwise("conflict")
    )
    return log.join(other, keys, "full").select(
        *keys,
        F.when(from_log, F.col("log_valor")).otherwise(F.col("records_valor")).alias("valor"),
        F.when(from_log, "bronze_observations").otherwise("bronze_records").alias("source"),
        "log_valor",
        "records_valor",
        status.alias("status"),
    )


def with_previous_value(recs: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Complete load records with the value that the load before gave the same date.

    Adds ``previous_load_id`` and ``previous_valor``, null where no earlier load (by ``loaded_at``, then
    ``load_id``) holds the date.  A hot series is reloaded so often that the loads of one date would crowd a
    single window, so they are split into buckets of append time: loads are ordered within their bucket, and the
    last load of each bucket is added to the next non-empty one, in front of its loads.  Nothing is joined, so
    records that are dealt out by series and date already stay where they are.
    """
    keys = ["series_id", "data"]
    recs = recs.withColumn("_b", _time_bucket("loaded_at", bucket_seconds))
    last = recs.groupBy(*keys, "_b").agg(F.max(F.struct("loaded_at", "load_id", "valor")).alias("_before"))
    following = F.lead("_b").over(Window.partitionBy(*keys).orderBy("_b"))
    carried = last.withColumn("_b", following).where("_b IS NOT NULL AND series_id IS NOT NULL")
    rows = recs.unionByName(carried, allowMissingColumns=True)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(F.col("_before").isNull(), "loaded_at", "load_id")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = rows.withColumns(
        {
            "_carried": F.col("_before").isNotNull(),
            "_prev_id": F.lag("load_id").over(in_bucket),
            "_prev_valor": F.lag("valor").over(in_bucket),
            "_before": F.first("_before").over(so_far),
        }
    ).where("NOT _carried")
    first_in_bucket = F.col("_prev_id").isNull()
    return prev.withColumns(
        {
            "previous_load_id": F.when(first_in_bucket, F.col("_before.load_id")).otherwise(F.col("_prev_id")),
            "previous_valor": F.when(first_in_bucket, F.col("_before.valor")).otherwise(F.col("_prev_valor")),
        }
    ).drop("_b", "_carried", "_prev_id", "_prev_valor", "_before")


def revised_observations(bronze: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Values a later load changed for a date an earlier load delivered."""
    prev = with_previous_value(complete_load_records(bronze), bucket_seconds)
    changed = prev.where(
        F.col("previous_load_id").isNotNull() & ~F.col("valor").eqNullSafe(F.col("previous_valor"))
    )
    return changed.select(
        "series_id", "data", "load_id", "valor", "previous_load_id", "previous_valor",
        (F.col("valor") - F.col("previous_valor")).alias("delta"),
    )


def orphan_series(catalog: DataFrame, requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Series requested or loaded but absent from the catalogue, with their activity."""
    req = requests.groupBy("series_id").agg(F.count(F.lit(1)).alias("requests"))
    brz = bronze.groupBy("series_id").agg(
        F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("bronze_rows")
    )
    seen = req.join(brz, "series_id", "full")
    orphans = seen.join(catalog.select("series_id"), "series_id", "left_anti")
    return orphans.select(
        "series_id",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def passing_loads(records: DataFrame) -> DataFrame:
    """``series_id, load_id`` of the loads that pass every Silver gate on their own; ``records`` holds no copies."""
    keys = ("series_id", "load_id")
    return silver_verdict(silver_audit(records, keys=keys), keys=keys).where("passed").select(*keys)


def last_good_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows of each series' latest load that passes every Silver gate on its own.

    Every load is audited separately (keys ``series_id, load_id``), so the
    gap window runs over the dates of one load.  Series with no passing load
    give no rows; a later failing load changes nothing.
    """
    recs = distinct_records(bronze)
    verdict = passing_loads(recs)
    times = bronze.groupBy("series_id", "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    best = verdict.join(times, ["series_id", "load_id"]).groupBy("series_id").agg(
        F.max(F.struct("loaded_at", "load_id")).getField("load_id").alias("load_id")
    )
    good = recs.join(best, ["series_id", "load_id"], "left_semi")
    return silver_clean(good).select(
        "series_id", "load_id", "data", "valor", "ano", "mes", "ano_mes", "dia_semana"
    )


def _required_columns_report(current: DataFrame, source: str) -> DataFrame:
    """One row per series from its current load and the required columns that it has (``present``)."""
    missing = F.filter(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda c: ~F.array_contains("present", c))
    return current.withColumn("missing", missing).select(
        F.lit(source).alias("source"),
        "series_id",
        "load_id",
        F.lit("required_columns").alias("gate"),
        "missing",
        F.size("missing").cast("double").alias("observed"),
        (F.size("missing") == 0).alias("passed"),
    )


def gate_required_columns(bronze: DataFrame, source: str) -> DataFrame:
    """Judge the columns of a stored log, before any value is typed; the same for each of its series."""
    present = F.array(*[F.lit(c) for c in bronze.columns]).alias("present")
    return _required_columns_report(current_loads(bronze).select("series_id", "load_id", present), source)


def gate_stored_fields(records: DataFrame, source: str) -> DataFrame:
    """Judge loads whose records are stored with the ``fields`` they came with.

    A column exists if any record of the load has a field of exactly that name, whatever its value.
    """
    names = [F.max(F.coalesce(F.array_contains("fields.name", c), F.lit(False))).alias(c) for c in REQUIRED_COLUMNS]
    per_load = records.groupBy("series_id", "load_id").agg(*names)
    present = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in REQUIRED_COLUMNS])).alias("present")
    current = current_loads(records).select("series_id", "load_id")
    return _required_columns_report(per_load.join(current, ["series_id", "load_id"]).select("series_id", "load_id", present), source)
