"""Ingest checks: request windows, expected volumes and payload gates.

A request asks one series for a day-first date window; its response body is a
JSON array of ``{"data", "valor"}`` objects.  A response is accepted into
Bronze only if, in this order, its HTTP status is a success, its body is valid
JSON, the payload is non-empty, it is an array of objects, the keys ``data``
and ``valor`` each occur in some record, and its record count lies within the
bounds expected for the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import day_first_date, weekday_count
from ratelake.sources.payloads import accepted_payload_records, parse_responses, payload_records
from ratelake.spec import IngestRules


def request_urls(requests: DataFrame, base: str) -> DataFrame:
    """API address of each request: ``base`` with ``{series}`` filled, plus the window.

    Dates are copied as stored: not escaped, re-padded or validated.
    """
    head, _, tail = base.partition("{series}")
    url = F.concat(
        F.lit(head), F.col("series_id").cast("string"), F.lit(tail),
        F.lit("?formato=json&dataInicial="), F.col("date_from"), F.lit("&dataFinal="), F.col("date_to"),
    )
    return requests.select("request_id", url.alias("url"))


def request_windows(requests: DataFrame) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``weekdays`` to each request."""
    return requests.withColumns(
        {"window_start": day_first_date("date_from"), "window_end": day_first_date("date_to")}
    ).withColumn("weekdays", weekday_count("window_start", "window_end"))


def row_bounds(weekdays: Column, rules: IngestRules = IngestRules()) -> tuple[Column, Column]:
    """Inclusive accepted record counts: weekdays x holiday factor, minus/plus the tolerance, truncated."""
    base = weekdays * F.lit(rules.holiday_factor)
    lower = F.floor(base * F.lit(1 - rules.tolerance)).cast("int")
    upper = F.floor(base * F.lit(1 + rules.tolerance)).cast("int")
    return lower, upper


def expected_row_bounds(requests: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """``(request_id, weekdays, lower_bound, upper_bound)`` per request."""
    w = request_windows(requests)
    lower, upper = row_bounds(F.col("weekdays"), rules)
    return w.select("request_id", "series_id", "weekdays", lower.alias("lower_bound"), upper.alias("upper_bound"))


def landed_responses(responses: DataFrame) -> DataFrame:
    """Responses with re-landed identical copies removed, decoded.

    Re-landed rows are exact copies, so ``distinct`` (a hash aggregate)
    removes them without sorting the bodies.
    """
    return parse_responses(responses.distinct())


def _non_empty_observed() -> Column:
    return (
        F.when(F.col("json_kind") == "array", F.col("n_elements"))
        .when(F.col("json_kind") == "object", F.when(F.size("object_keys") > 0, 1).otherwise(0))
        .when(F.col("json_kind") == "null", F.lit(0))
    )


def gate_non_empty(parsed: DataFrame) -> DataFrame:
    """Per successful, valid-JSON response: does the payload hold a record?"""
    obs = _non_empty_observed()
    return parsed.where(F.col("is_success") & F.col("json_kind").isNotNull()).select(
        "request_id", F.lit("non_empty").alias("gate"), obs.cast("double").alias("observed"), (obs > 0).alias("passed")
    )


def missing_keys(rules: IngestRules = IngestRules()) -> Column:
    """Required keys present in no record, in the required order."""
    req = F.array(*[F.lit(k) for k in rules.required_keys])
    return F.filter(
        req, lambda k: ~F.exists("element_keys", lambda ks: F.array_contains(ks, k))
    )


def _record_arrays(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_success") & F.col("all_objects") & (F.col("n_elements") > 0))


def gate_payload_columns(parsed: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Per non-empty record array: required keys missing from the whole payload."""
    m = missing_keys(rules)
    return _record_arrays(parsed).select(
        "request_id", F.lit("payload_columns").alias("gate"), m.alias("missing"),
        F.size(m).cast("double").alias("observed"), (F.size(m) == 0).alias("passed"),
    )


def gate_row_count(parsed: DataFrame, requests: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Per non-empty record array: is its record count within the window's bounds?"""
    bounds = expected_row_bounds(requests, rules).select("request_id", "lower_bound", "upper_bound")
    n = F.col("n_elements")
    return _record_arrays(parsed).join(bounds, "request_id", "left").select(
        "request_id", F.lit("row_count").alias("gate"), n.cast("double").alias("observed"),
        "lower_bound", "upper_bound",
        F.coalesce(n.between(F.col("lower_bound"), F.col("upper_bound")), F.lit(False)).alias("passed"),
    )


def bronze_request_audit(parsed: DataFrame, requests: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """One ingest outcome per landed response, the first check that fails or 'accepted'."""
    bounds = expected_row_bounds(requests, rules)
    j = parsed.join(bounds, "request_id", "left")
    n = F.col("n_elements")
    outcome = (
        F.when(~F.col("is_success"), F.lit("http_error"))
        .when(F.col("json_kind").isNull(), F.lit("invalid_json"))
        .when(_non_empty_observed() == 0, F.lit("empty_payload"))
        .when(~F.col("all_objects"), F.lit("invalid_json"))
        .when(F.size(missing_keys(rules)) > 0, F.lit("missing_columns"))
        .when(~F.coalesce(n.between(F.col("lower_bound"), F.col("upper_bound")), F.lit(False)), F.lit("row_count"))
        .otherwise(F.lit("accepted"))
    )
    return j.select(
        "request_id", "series_id", "http_status",
        F.when(F.col("json_kind") == "array", n).cast("int").alias("records"),
        "lower_bound", "upper_bound", outcome.alias("outcome"),
        "fetched_at", "body",
    )


def quarantine_bad_payloads(audit: DataFrame) -> DataFrame:
    """Rejected responses with their raw body and outcome."""
    return audit.where(F.col("outcome") != "accepted").select(
        "request_id", "series_id", "fetched_at", "http_status", "outcome", "body"
    )


def source_json_records(parsed: DataFrame) -> DataFrame:
    """One raw row per element of every successful array-of-objects response."""
    return payload_records(parsed.where("is_success")).select("request_id", "record_no", "data", "valor", "has_valor")


def accepted_records(audit: DataFrame, loads: DataFrame) -> DataFrame:
    """Bronze rows of the accepted responses of an ``audit``; ``loads`` gives ``series_id``, ``load_id`` and ``loaded_at``.

    Whole responses are joined, before they are expanded to records.  The audit has checked the bodies, so
    they are not checked again.
    """
    accepted = audit.where("outcome = 'accepted'").select(F.col("request_id").alias("load_id"), "body").distinct()
    return accepted_payload_records(accepted.join(loads, "load_id"))


def request_retry_outcome(
    requests: DataFrame, responses: DataFrame, bronze: DataFrame, bucket_seconds: int = 86400
) -> DataFrame:
    """Retry chains of request attempts: attempts used and how each chain ended.

    An attempt after the first joins the latest earlier first attempt of the
    same series and window text.  A hot series requests the same window again
    and again, so the requests of one window are split into buckets of request
    time: each bucket carries its latest first attempt forward, and a request
    with none earlier in its bucket takes the latest first attempt of the
    earlier buckets, which comes from one row per bucket.
    """
    keys = ["series_id", "date_from", "date_to"]
    req = requests.withColumn("_b", F.floor(F.unix_micros("requested_at") / F.lit(bucket_seconds * 1_000_000)))
    first_attempt = F.when(F.col("attempt") == 1, F.col("request_id"))
    in_bucket = (
        Window.partitionBy(*keys, "_b")
        .orderBy("requested_at", "attempt", "request_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    req = req.withColumn("_in_bucket", F.last(first_attempt, ignorenulls=True).over(in_bucket))
    per_bucket = req.groupBy(*keys, "_b").agg(
        F.max(F.when(F.col("attempt") == 1, F.struct("requested_at", "request_id"))).getField("request_id").alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    chained = (
        req.join(per_bucket, [*keys, "_b"], "left")
        .withColumn("first_request_id", F.coalesce("_in_bucket", "_earlier"))
        .where(F.col("first_request_id").isNotNull())
    )
    chains = chained.groupBy("first_request_id", "series_id", "date_from", "date_to").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.struct("attempt", "requested_at", "request_id")).getField("request_id").alias("final_request_id"),
    )
    status = responses.select(
        F.col("request_id").alias("final_request_id"), F.col("http_status").alias("final_status")
    ).distinct()
    loaded = bronze.select(F.col("load_id").alias("final_request_id")).distinct().withColumn("loaded", F.lit(True))
    return (
        chains.join(status, "final_request_id", "left")
        .join(loaded, "final_request_id", "left")
        .select(
            "first_request_id", "series_id", "date_from", "date_to", "attempts", "final_request_id",
            "final_status", F.coalesce("loaded", F.lit(False)).alias("loaded"),
        )
    )
