"""Bronze filled by a stream of requests: each window is asked for once, when it becomes due, and its answer checked and loaded.

A micro-batch stores its requests, lands their answers as they came, and hands both to the ingest job, which keeps the outcome of each
answer, sets rejected ones aside and appends the records of the others. A batch that is repeated after a stop finds its answers
landed and doesn't ask again, and the ingest job appends nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelake.plans.bronze_job import read_bronze, run_ingest
from ratelake.plans.layers import LayerStore, table_exists
from ratelake.spec import IngestRules
from ratelake.streaming.jobs import _batch_path, _is_file, _start


def start_rate_windows(
    stream: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    store: LayerStore,
    checkpoint: str,
    existing_bronze: DataFrame | None = None,
    loaded_at: dt.datetime | None = None,
    rules: IngestRules = IngestRules(),
    available_now: bool = True,
) -> StreamingQuery:
    """Take up the requests of ``stream``, except those whose load ``existing_bronze`` holds.

    ``ask`` gets the due requests and returns the responses: ``request_id``, ``fetched_at``, ``http_status``, ``content_type`` and ``body``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        due, answers = _batch_path(store.path("windows/requests"), batch_id), _batch_path(store.path("windows/answers"), batch_id)
        if existing_bronze is not None:
            batch = batch.join(existing_bronze.select(F.col("load_id").alias("request_id")), "request_id", "left_anti")
        # Both are written whole or not at all, as the marker shows.
        if not _is_file(spark, f"{due}/_SUCCESS"):
            batch.distinct().write.mode("overwrite").parquet(due)
        requests = spark.read.parquet(due)
        if not _is_file(spark, f"{answers}/_SUCCESS"):
            ask(requests).write.mode("overwrite").parquet(answers)
        run_ingest(spark, requests, spark.read.parquet(answers), store, loaded_at=loaded_at, rules=rules)

    return _start(stream, write, checkpoint, available_now)


def read_window_report(spark: SparkSession, store: LayerStore) -> DataFrame:
    """One row per request taken up: the status and ``outcome`` of its answer ('no_answer' if none) and the records stored from it."""
    requests = spark.read.parquet(store.path("windows/requests")).select("request_id", "series_id").distinct()
    status = spark.read.parquet(store.path("windows/answers")).select("request_id", "http_status").distinct()
    report = requests.join(status, "request_id", "left")
    if table_exists(spark, store.ingest_audit):
        report = report.join(spark.read.parquet(store.ingest_audit).select("request_id", "outcome"), "request_id", "left")
    else:
        report = report.withColumn("outcome", F.lit(None).cast("string"))
    stored = read_bronze(spark, store).groupBy(F.col("load_id").alias("request_id")).agg(F.count_distinct("record_no").alias("stored"))
    return report.join(stored, "request_id", "left").select(
        "request_id", "series_id", "http_status", F.coalesce("outcome", F.lit("no_answer")).alias("outcome"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored_records"),
    )
