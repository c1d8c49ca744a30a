"""Streaming jobs that keep Silver-side tables current as Bronze loads are appended.

The Bronze log is read as a file stream in append order.  Progress lives in a
checkpoint folder, so a restarted query resumes where it stopped, neither
skipping nor repeating input files.  Sinks are written with ``foreachBatch``
into one folder per micro-batch id, replaced if a batch is replayed, so a
replay after a failure never duplicates rows.  Readers merge the folders, so no
stream keeps state; ``compact_latest_values`` merges them for good now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelake.operators.loads import current_load_records, current_loads, dealt_out
from ratelake.operators.quality import series_quality_report, silver_audit
from ratelake.operators.typed import add_calendar, is_complete, type_records
from ratelake.functions.rates import compound_rate
from ratelake.plans.layers import series_bucket
from ratelake.sources.tables import BRONZE_SCHEMA

RECORD_COLUMNS = ["series_id", "load_id", "record_no", "data", "valor"]
TYPED_COLUMNS = [*RECORD_COLUMNS, "ano", "mes", "ano_mes", "dia_semana"]
LATEST_SCHEMA = "series_id bigint, data date, valor double, load_id bigint, loaded_at timestamp, record_no int"
MONTHLY_STREAM_COLUMNS = [
    "series_id", "ano_mes", "media_diaria_mensal", "taxa_acumulada_mensal", "dias_uteis", "data_inicio", "data_fim",
]


#: Bytes of files in one micro-batch of a stream that has a long log to catch up with.
BACKLOG_BYTES = 1 << 30

#: A micro-batch writes the latest values of a month to so many files at most, each with its part of the series.
FILES_A_MONTH = 8
MONTH_PLACE = ["ano_mes", "series_bucket"]


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Bronze log as a stream, with its schema, one or more files per micro-batch.

    ``path`` is the log's folder, into which loads are appended as new files.
    A log stored as one Parquet file is streamed from its parent folder,
    filtered to that file's name.
    """
    return table_stream(spark, path, BRONZE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Any append-only table as a stream of its files.

    Every micro-batch has a fixed cost and looks at what earlier ones stored.  To catch up with a log of many files, give
    ``max_bytes_per_trigger``, which takes the place of the number of files: then the micro-batches grow with the
    log, not in number with its files.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger is None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ----------------------------------------------------------------- typed records


def start_typed_records(
    stream: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Type and enrich records as they arrive; incomplete ones go to ``quarantine``.

    A restarted append repeats ``(load_id, record_no)``: copies inside a
    micro-batch are dropped there, and copies in different micro-batches are
    collapsed by the reader, so the stream holds no per-record state however
    long it runs.  No gate applies and nothing is dropped for lateness.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        add_calendar(_once(batch.where(is_complete()).select(*RECORD_COLUMNS))).select(*TYPED_COLUMNS).write.mode(
            "overwrite"
        ).parquet(_batch_path(sink, batch_id))
        incomplete = batch.where(~is_complete()).dropDuplicates(["load_id", "record_no"])
        incomplete.select("series_id", "load_id", "record_no", "data_text", "valor_text", "data_status").write.mode(
            "overwrite"
        ).parquet(_batch_path(quarantine, batch_id))

    return _start(type_records(stream), write, checkpoint, available_now)


def _once(records: DataFrame) -> DataFrame:
    """One row per ``(load_id, record_no)``.

    Records come without texts: fixed-width columns are aggregated by hash, texts would have every record sorted.  They are dealt out
    by load first, so that no task holds the records of whole files.
    """
    return dealt_out(records, "load_id").dropDuplicates(["load_id", "record_no"])


def read_typed_records(spark: SparkSession, sink: str) -> DataFrame:
    """Typed records written so far, one per ``(load_id, record_no)``."""
    return add_calendar(_once(spark.read.parquet(sink).select(*RECORD_COLUMNS))).select(*TYPED_COLUMNS)


# ----------------------------------------------------------------- latest values and monthly rates


def start_latest_values(
    stream: DataFrame, latest_sink: str, monthly_sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert the latest value per series and date, and refresh the months it touches.

    Each micro-batch is reduced on its own to one record per ``(series_id, data)`` and written, partitioned by
    month.  Readers take the record of the latest load (by ``loaded_at``, then ``load_id``, then ``record_no``),
    whichever batch brought it, so a load that arrives late cannot win.  Then only the months that the batch
    touches are computed again: their list is bounded by the calendar and prunes the table's partitions.
    """
    typed = type_records(stream).where(is_complete())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            _latest_record(_by_month(batch), *MONTH_PLACE).drop("series_bucket").withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano_mes", "batch_id")
            .parquet(latest_sink)
        )
        monthly = monthly_from_latest(values_of_changed_months(_read_latest_raw(spark, latest_sink), batch_id))
        monthly.write.mode("overwrite").parquet(_batch_path(monthly_sink, batch_id))

    return _start(typed, write, checkpoint, available_now)


def values_of_changed_months(stored: DataFrame, batch_id: int) -> DataFrame:
    """The latest values of the months and series that a micro-batch touched.

    They are merged with what other micro-batches wrote to these months, if there is any.
    """
    written = stored.where(F.col("batch_id") == batch_id)
    months = [r["ano_mes"] for r in written.select("ano_mes").distinct().collect()]
    stored = stored.where(F.col("ano_mes").isin(months))
    if stored.where(F.col("batch_id") != batch_id).isEmpty():
        return written
    return _latest_record(stored.join(written.select("series_id", "ano_mes").distinct(), ["series_id", "ano_mes"], "left_semi"))


def _by_month(records: DataFrame) -> DataFrame:
    """Records dealt out so that a task holds whole months of a part of the series, and a month is written to few files."""
    place = {"ano_mes": F.date_format("data", "yyyy-MM"), "series_bucket": series_bucket(FILES_A_MONTH)}
    records = records.select("series_id", "data", "valor", "load_id", "loaded_at", "record_no").withColumns(place)
    return dealt_out(records, *MONTH_PLACE)


def _latest_record(df: DataFrame, *place: str) -> DataFrame:
    """The record of the latest load for each series and date; columns of ``place`` follow from these two and are kept."""
    best = F.max(F.struct("loaded_at", "load_id", "record_no", "valor")).alias("best")
    return df.groupBy(*place, "series_id", "data").agg(best).select(
        "series_id", "data", "best.valor", "best.load_id", "best.loaded_at", "best.record_no", *place
    )


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def _read_latest_raw(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(LATEST_SCHEMA + ", ano_mes string, batch_id bigint").parquet(sink)


def read_latest_values(spark: SparkSession, sink: str) -> DataFrame:
    """The merged latest-value table: one row per series and date.

    A micro-batch has one row for these already, so there is nothing to merge if only one was written.
    """
    stored = _read_latest_raw(spark, sink)
    if stored.select("batch_id").distinct().count() > 1:
        return _latest_record(stored)
    return stored.drop("ano_mes", "batch_id")


def compact_latest_values(spark: SparkSession, sink: str, target: str) -> None:
    """Write the merged latest-value table to ``target``, a folder not in use, as a sink of its own.

    Run it while the stream is stopped, then start the stream again with the same checkpoint and ``target`` as its
    sink.  The old folder is left to its owner.
    """
    merged = read_latest_values(spark, sink).withColumns({"ano_mes": F.date_format("data", "yyyy-MM"), "batch_id": F.lit(-1)})
    merged.repartitionByRange("ano_mes", "series_id").write.partitionBy("ano_mes", "batch_id").parquet(target)


def monthly_from_latest(latest: DataFrame) -> DataFrame:
    """Monthly mean and compounded rate of latest values."""
    return latest.groupBy("series_id", F.date_format("data", "yyyy-MM").alias("ano_mes")).agg(
        F.avg("valor").alias("media_diaria_mensal"),
        compound_rate("valor").alias("taxa_acumulada_mensal"),
        F.count("valor").alias("dias_uteis"),
        F.min("data").alias("data_inicio"),
        F.max("data").alias("data_fim"),
    )


def read_monthly(spark: SparkSession, sink: str) -> DataFrame:
    """Current monthly rates: the newest batch's row per series and month."""
    raw = spark.read.parquet(sink)
    return _newest(raw, ["series_id", "ano_mes"]).select(*MONTHLY_STREAM_COLUMNS)


# ----------------------------------------------------------------- quality gates


def start_series_quality(
    stream: DataFrame, records_sink: str, report_sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the six Silver gates of each series' current load up to date as loads arrive, whole or in pieces.

    A micro-batch keeps the records of the newest load that it brings for each series, as an older one can never
    become current.  The series that it touches are then judged again on all stored pieces of their current load;
    their buckets prune the table of records.  An older load that arrives late, and records appended again, leave
    the report as it is.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_records(_of_current_loads(batch), records_sink, batch_id)
        written = _read_records(spark, records_sink).where(F.col("batch_id") == batch_id)
        touched = written.select("series_id", "series_bucket").distinct()
        # At most one row for each bucket of the table.
        buckets = [r["series_bucket"] for r in touched.select("series_bucket").distinct().collect()]
        stored = _read_records(spark, records_sink).where(F.col("series_bucket").isin(buckets))
        current = current_load_records(stored.join(touched.select("series_id"), "series_id", "left_semi").drop("batch_id"))
        series_quality_report(silver_audit(current)).write.mode("overwrite").parquet(_batch_path(report_sink, batch_id))

    return _start(stream, write, checkpoint, available_now)


def _of_current_loads(records: DataFrame) -> DataFrame:
    return records.join(current_loads(records).select("series_id", "load_id"), ["series_id", "load_id"], "left_semi").distinct()


def _write_records(records: DataFrame, sink: str, batch_id: int) -> None:
    (
        records.withColumns({"series_bucket": series_bucket(), "batch_id": F.lit(batch_id)})
        .repartitionByRange("series_bucket", "series_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series_bucket", "batch_id")
        .parquet(sink)
    )


def _read_records(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(f"{BRONZE_SCHEMA}, series_bucket int, batch_id bigint").parquet(sink)


def read_series_quality(spark: SparkSession, sink: str) -> DataFrame:
    """The gates of each series as its newest micro-batch left them."""
    columns = ["series_id", "gate", "gate_order", "observed", "passed", "first_failure"]
    return _newest(spark.read.parquet(sink), ["series_id", "gate"]).select(*columns)


def compact_quality_records(spark: SparkSession, sink: str, target: str) -> None:
    """Write the records of the current loads to ``target``, a folder not in use, for the stopped stream to go on from."""
    _write_records(_of_current_loads(_read_records(spark, sink).drop("series_bucket", "batch_id")), target, -1)
