"""Streaming jobs over a Bronze log that arrives as several files.

The log of sf0.01 is split into files by load and streamed one file per
micro-batch, so revisions of a date arrive in later micro-batches than the
values they replace.  A second run on the same checkpoint picks up a file
appended after the first run and nothing else.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelake.operators.loads import current_load_records, merge_latest_observations
from ratelake.operators.quality import series_quality_report, silver_audit
from ratelake.plans.layers import new_run_store
from ratelake.sources.tables import BRONZE_SCHEMA, REQUESTS_SCHEMA, RateTables
from ratelake.streaming import jobs
from ratelake.streaming.silence import read_silences, start_silence_reports
from ratelake.streaming.windows import read_window_report, start_rate_windows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_over_many_files_resumes_and_matches_batch(spark, data_dir):
    bronze = RateTables(spark, f"{data_dir}/sf0.01").bronze
    store = new_run_store(spark, "test-stream")
    log = store.path("log")
    # The newest tenth of loads arrives only after the first run.
    cut = bronze.agg(F.percentile_approx("loaded_at", 0.9)).first()[0]
    early, late = bronze.where(F.col("loaded_at") <= cut), bronze.where(F.col("loaded_at") > cut)
    early.repartition(4, "load_id").write.parquet(log + "/part=1")

    def run(sink):
        q = jobs.start_latest_values(
            jobs.bronze_stream(spark, log), sink, store.path("monthly"), store.path("cp")
        )
        q.awaitTermination()
        return q

    first = run(store.path("latest"))
    assert len(first.recentProgress) >= 4
    assert rows(jobs.read_latest_values(spark, store.path("latest")).drop("record_no")) == rows(
        merge_latest_observations(early)
    )

    late.repartition(2, "load_id").write.parquet(log + "/part=2")
    # The stream goes on from the compacted table.
    jobs.compact_latest_values(spark, store.path("latest"), store.path("compacted"))
    second = run(store.path("compacted"))
    processed = sum(p["numInputRows"] for p in second.recentProgress)
    assert processed == late.count()
    latest = merge_latest_observations(bronze)
    assert rows(jobs.read_latest_values(spark, store.path("compacted")).drop("record_no")) == rows(latest)
    got = rows(jobs.read_monthly(spark, store.path("monthly")))
    want = rows(jobs.monthly_from_latest(latest).select(*jobs.MONTHLY_STREAM_COLUMNS))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[4:] == w[4:]
        assert g[2] == w[2] or abs(g[2] - w[2]) <= 1e-12
        assert g[3] == w[3] or abs(g[3] - w[3]) <= 1e-9 * max(1.0, abs(w[3]))


def test_a_long_log_is_caught_up_with_in_one_batch(spark):
    store = new_run_store(spark, "test-backlog")
    records = spark.range(60).selectExpr(
        "id % 3 AS series_id", "id % 6 AS load_id", "CAST(id AS int) AS record_no", "'02/01/2024' AS data", "'0.04' AS valor",
        "timestamp_seconds(id % 6) AS loaded_at",
    )
    records.repartition(6, "record_no").write.parquet(store.path("log"))
    stream = jobs.bronze_stream(spark, store.path("log"), max_bytes_per_trigger=jobs.BACKLOG_BYTES)
    query = jobs.start_latest_values(stream, store.path("latest"), store.path("monthly"), store.path("cp"))
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert rows(jobs.read_latest_values(spark, store.path("latest")).drop("record_no")) == rows(merge_latest_observations(records))


def _after_each_batch(spark, name):
    """The table of latest values after a micro-batch with a day of January and four of February, and after one that revises a day."""
    sink = new_run_store(spark, name).path("latest")
    for batch_id, days in enumerate((range(5), range(3, 4))):
        spark.range(days.start, days.stop).selectExpr(
            "7L AS series_id", "date_add(DATE'2024-01-31', CAST(id AS int)) AS data", f"{batch_id}.04D AS valor", f"{batch_id}L AS load_id",
            f"timestamp_seconds({batch_id}) AS loaded_at", "CAST(id AS int) AS record_no", f"{batch_id}L AS batch_id",
        ).withColumn("ano_mes", F.date_format("data", "yyyy-MM")).write.mode("append").partitionBy("ano_mes", "batch_id").parquet(sink)
        yield sink


def test_latest_values_are_merged_only_if_several_batches_wrote(spark, capsys):
    merged = []
    for sink in _after_each_batch(spark, "test-merged"):
        latest = jobs.read_latest_values(spark, sink)
        latest.explain()
        merged.append(("Aggregate" in capsys.readouterr().out, latest.count(), latest.agg(F.max("valor")).first()[0]))
    assert merged == [(False, 5, 0.04), (True, 5, 1.04)]


def test_changed_months_are_joined_only_with_earlier_values(spark, capsys):
    joined = []
    for batch_id, sink in enumerate(_after_each_batch(spark, "test-months")):
        values = jobs.values_of_changed_months(
            spark.read.schema(jobs.LATEST_SCHEMA + ", ano_mes string, batch_id bigint").parquet(sink), batch_id
        )
        values.explain()
        joined.append(("Join" in capsys.readouterr().out, values.count(), values.agg(F.max("valor")).first()[0]))
    assert joined == [(False, 5, 0.04), (True, 4, 1.04)]


def test_typed_stream_collapses_repeated_appends(spark, data_dir):
    bronze = RateTables(spark, f"{data_dir}/sf0.01").bronze
    store = new_run_store(spark, "test-typed")
    log = store.path("log")
    bronze.repartition(3, "load_id").write.parquet(log + "/part=1")
    # A stopped load appended again: the same rows arrive in a later file.
    bronze.limit(500).write.parquet(log + "/part=2")
    q = jobs.start_typed_records(
        jobs.bronze_stream(spark, log), store.path("typed"), store.path("quarantine"), store.path("cp")
    )
    q.awaitTermination()
    typed = jobs.read_typed_records(spark, store.path("typed"))
    assert typed.count() == typed.select("load_id", "record_no").distinct().count()
    complete = bronze.dropDuplicates(["load_id", "record_no"]).join(
        typed.select("load_id", "record_no"), ["load_id", "record_no"], "left_semi"
    )
    assert typed.count() == complete.count() > 0


def test_streamed_gates_follow_the_current_load_however_it_arrives(spark, data_dir):
    bronze = RateTables(spark, f"{data_dir}/sf0.001").bronze
    store = new_run_store(spark, "test-quality")
    log = store.path("log")
    cut = bronze.agg(F.percentile_approx("loaded_at", 0.7)).first()[0]

    def run(records):
        jobs.start_series_quality(jobs.bronze_stream(spark, log), records, store.path("report"), store.path("cp")).awaitTermination()
        return rows(jobs.read_series_quality(spark, store.path("report")))

    # Dealt by record, so that every load arrives in pieces; the newer loads come first.
    newer = bronze.where(F.col("loaded_at") > cut)
    newer.repartition(2, "record_no").write.parquet(log + "/part=1")
    assert run(store.path("records")) == rows(series_quality_report(silver_audit(current_load_records(newer))))
    jobs.compact_quality_records(spark, store.path("records"), store.path("compacted"))
    # Late older loads, and some records again.
    bronze.where(F.col("loaded_at") <= cut).union(newer.limit(200)).coalesce(1).write.parquet(log + "/part=2")
    assert run(store.path("compacted")) == rows(series_quality_report(silver_audit(current_load_records(bronze))))


def test_silences_are_reported_once_and_follow_late_loads(spark):
    store = new_run_store(spark, "test-silence")
    log = store.path("log")

    def arrive(part, *loads):
        df = spark.createDataFrame([(s, i, 0, None, None, day) for s, i, day in loads], BRONZE_SCHEMA.replace("loaded_at timestamp", "day int"))
        df = df.withColumn("loaded_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
        df.union(df.limit(1)).coalesce(1).write.parquet(f"{log}/part={part}")
        start_silence_reports(jobs.bronze_stream(spark, log), store.path("spans"), store.path("reports"), store.path("cp")).awaitTermination()
        found = read_silences(spark, store.path("spans")).selectExpr(
            "series_id", "unix_seconds(silent_from) DIV 86400", "last_load_id", "unix_seconds(resumed_at) DIV 86400"
        )
        return rows(found), spark.read.parquet(store.path("reports")).count()

    # Exactly 12 days are no silence; load 12 shares its time with 11.
    assert arrive(1, (1, 11, 100), (1, 12, 100), (2, 21, 112)) == ([], 0)
    # Series 1 is silent, though it sends nothing.
    assert arrive(2, (2, 22, 120)) == ([(1, 100, 12, None)], 1)
    assert arrive(3, (2, 23, 121), (1, 13, 140)) == ([(1, 100, 12, 140), (2, 121, 23, None)], 2)
    # A late load splits the silence, and the part after it is new.
    assert arrive(4, (1, 14, 113)) == ([(1, 100, 12, 113), (1, 113, 14, 140), (2, 121, 23, None)], 3)


def test_due_windows_are_asked_for_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = RateTables(spark, root)
    store = new_run_store(spark, "test-windows")
    t.requests.repartition(3, "request_id").write.parquet(store.path("log"))
    asked = []

    def ask(due):
        asked.extend(r.request_id for r in due.select("request_id").collect())
        return t.responses.join(due.select("request_id"), "request_id", "left_semi")

    def run(checkpoint):
        stream = jobs.table_stream(spark, store.path("log"), REQUESTS_SCHEMA)
        start_rate_windows(stream, ask, store, store.path(checkpoint), t.bronze).awaitTermination()
        return rows(read_window_report(spark, store))

    first = run("cp")
    assert len(asked) == len(set(asked)) == len(first) and any(r[4] for r in first)
    # As after a stop in which the stream lost its progress: every batch comes again.
    assert run("lost") == first and len(asked) == len(first)


def test_typed_records_count_once_without_being_sorted(spark):
    store = new_run_store(spark, "test-typed")
    records = spark.range(60).selectExpr(
        "id % 3 AS series_id", "id % 6 AS load_id", "CAST(id AS int) AS record_no", "IF(id < 6, '31/02/2024', '2/1/2024') AS data",
        "' 0.04\t' AS valor", "timestamp_seconds(id % 6) AS loaded_at",
    )
    records.union(records).repartition(4, "record_no").write.parquet(store.path("log"))
    records.write.mode("append").parquet(store.path("log"))
    stream = jobs.bronze_stream(spark, store.path("log"))
    jobs.start_typed_records(stream, store.path("typed"), store.path("quarantine"), store.path("cp")).awaitTermination()
    found = jobs.read_typed_records(spark, store.path("typed"))
    assert sorted((r.record_no, str(r.data), r.valor, r.ano_mes, r.dia_semana) for r in found.collect()) == [
        (n, "2024-01-02", 0.04, "2024-01", "Terça") for n in range(6, 60)
    ]
    assert {(r.record_no, r.data_status) for r in spark.read.parquet(store.path("quarantine")).collect()} == {(n, "malformed") for n in range(6)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
