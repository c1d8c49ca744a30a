"""Series that have stopped delivering, reported while their silence lasts.

A gap that is still open arrives in no record, so each micro-batch compares the last load of every series with the newest load of all.
Time is cut into spans as long as the allowed gap. Within a span no two loads are too far apart, so its first and last load are all that
has to be kept of it, however often a series is loaded. Spans merge in any order: late loads and repeated records do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelake.plans.layers import table_exists
from ratelake.streaming.jobs import _batch_path, _start

ALLOWED_GAP_SECONDS = 12 * 86400
# Every so many micro-batches the spans are written together, so that readers open few folders.
MERGE_EVERY = 50
SPAN_SCHEMA = "series_id bigint, span bigint, first_at timestamp, last struct<loaded_at: timestamp, load_id: bigint>"


def load_spans(records: DataFrame, gap_seconds: int = ALLOWED_GAP_SECONDS) -> DataFrame:
    """First and last load of each series in each span of time."""
    span = F.floor(F.unix_micros("loaded_at") / F.lit(gap_seconds * 1_000_000)).alias("span")
    return records.groupBy("series_id", span).agg(
        F.min("loaded_at").alias("first_at"), F.max(F.struct("loaded_at", "load_id")).alias("last")
    )


def _merged(spans: DataFrame) -> DataFrame:
    return spans.groupBy("series_id", "span").agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))


def silences(spans: DataFrame, gap_seconds: int = ALLOWED_GAP_SECONDS) -> DataFrame:
    """``series_id``, ``silent_from``, ``last_load_id`` and ``resumed_at`` of each gap longer than allowed; null while it lasts."""
    newest = spans.agg(F.max("last.loaded_at")).scalar()
    following = F.lead("first_at").over(Window.partitionBy("series_id").orderBy("span"))
    gaps = spans.withColumn("resumed_at", following)
    silent = F.unix_micros(F.coalesce("resumed_at", newest)) - F.unix_micros("last.loaded_at") > gap_seconds * 1_000_000
    return gaps.where(silent).select(
        "series_id", F.col("last.loaded_at").alias("silent_from"), F.col("last.load_id").alias("last_load_id"), "resumed_at"
    )


def _read_spans(spark: SparkSession, sink: str) -> DataFrame:
    stored = spark.read.schema(f"{SPAN_SCHEMA}, batch_id bigint").parquet(sink)
    newest = stored.select(F.max("batch_id")).first()[0]
    return _merged(stored.where(F.col("batch_id") >= (newest or 0) // MERGE_EVERY * MERGE_EVERY))


def start_silence_reports(
    stream: DataFrame, spans_sink: str, reports_sink: str, checkpoint: str, gap_seconds: int = ALLOWED_GAP_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Report each silence once, in the micro-batch that shows it: ``reports_sink`` gets its series, beginning and last load."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spans = load_spans(batch, gap_seconds)
        if batch_id and batch_id % MERGE_EVERY == 0:
            earlier = spark.read.schema(f"{SPAN_SCHEMA}, batch_id bigint").parquet(spans_sink)
            earlier = earlier.where(F.col("batch_id").between(batch_id - MERGE_EVERY, batch_id - 1)).drop("batch_id")
            spans = _merged(spans.unionByName(earlier))
        spans.write.mode("overwrite").parquet(_batch_path(spans_sink, batch_id))
        found = silences(_read_spans(spark, spans_sink), gap_seconds).drop("resumed_at")
        if table_exists(spark, reports_sink):
            reported = spark.read.parquet(reports_sink).where(F.col("batch_id") < batch_id)
            found = found.join(reported, ["series_id", "silent_from"], "left_anti")
        found.write.mode("overwrite").parquet(_batch_path(reports_sink, batch_id))

    return _start(stream, write, checkpoint, available_now)


def read_silences(spark: SparkSession, spans_sink: str, gap_seconds: int = ALLOWED_GAP_SECONDS) -> DataFrame:
    """All silences as known now; loads that came late have shortened, split or removed those reported before."""
    return silences(_read_spans(spark, spans_sink), gap_seconds)
