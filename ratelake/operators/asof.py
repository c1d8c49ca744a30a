"""As-of joins: what was the newest fact about a key at a given time?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import year_month_label
from ratelake.operators.ingest import request_windows


def newest_at(asked: DataFrame, facts: DataFrame, keys: list[str], at: str, order: list[str], bucket_seconds: int = 86400) -> DataFrame:
    """``asked`` with ``known``: the fact of the same ``keys`` that was the newest at the time ``at``, null before the first.

    Facts count from the time in the first column of ``order``, that moment included; the other columns of ``order`` break ties.
    One key may have most of the rows, so they are split into buckets of time. Each bucket is searched alone, and what was known
    when it began comes from one row per bucket.
    """
    fact = F.struct(*order, *[c for c in facts.columns if c not in (*keys, *order)])
    asked = asked.withColumn("_at", F.col(at))
    rows = facts.select(*keys, F.col(order[0]).alias("_at"), fact.alias("_fact"), F.lit(False).alias("_asks"))
    rows = asked.withColumn("_asks", F.lit(True)).unionByName(rows, allowMissingColumns=True)
    rows = rows.withColumn("_bucket", F.floor(F.unix_micros("_at") / F.lit(bucket_seconds * 1_000_000)))

    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, "_bucket").agg(F.max("_fact").alias("_newest"))
    buckets = buckets.select(*keys, "_bucket", F.max("_newest").over(earlier).alias("_before"))
    # The frame takes in facts of the very same moment.
    rows = rows.withColumn("_within", F.max("_fact").over(Window.partitionBy(*keys, "_bucket").orderBy("_at"))).where("_asks")
    return rows.join(buckets, [*keys, "_bucket"]).withColumn("known", F.coalesce("_within", "_before")).select(
        *[c for c in asked.columns if c != "_at"], "known"
    )


def rates_known_at_request(requests: DataFrame, vintages: DataFrame) -> DataFrame:
    """The monthly rates in force when each request was sent, for the months of its window, and their revision since.

    ``vintages`` holds every version of each monthly rate. A month appears if it has any version; ``known_load_id`` and
    ``known_taxa`` are null if none was in force yet. Windows that end before they start give no row.
    """
    latest = vintages.where("valid_to IS NULL").select("series_id", "ano_mes", F.col("taxa_acumulada_mensal").alias("latest_taxa"))
    months = F.sequence(F.trunc("window_start", "MM"), F.trunc("window_end", "MM"), F.expr("INTERVAL 1 MONTH"))
    asked = (
        request_windows(requests).where("window_start <= window_end")
        .select("request_id", "series_id", "requested_at", F.explode(months).alias("month"))
        .withColumn("ano_mes", year_month_label("month")).drop("month")
        # A small table of requests has many months: its size tells nothing about their number, so neither side is broadcast.
        .join(latest.hint("merge"), ["series_id", "ano_mes"])
    )
    versions = vintages.select("series_id", "ano_mes", "valid_from", "load_id", "taxa_acumulada_mensal")
    known = newest_at(asked, versions, ["series_id", "ano_mes"], "requested_at", ["valid_from", "load_id"])
    return known.select(
        "request_id",
        "series_id",
        "ano_mes",
        F.col("known.load_id").alias("known_load_id"),
        F.col("known.taxa_acumulada_mensal").alias("known_taxa"),
        "latest_taxa",
        (F.col("latest_taxa") - F.col("known.taxa_acumulada_mensal")).alias("revisao_pp"),
    )
