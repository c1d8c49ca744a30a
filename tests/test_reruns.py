"""Decoding of unusual responses, and runs that are repeated on one store."""

from __future__ import annotations

import json

import pytest

from ratelake.operators.ingest import bronze_request_audit, landed_responses, source_json_records
from ratelake.operators.loads import gate_required_columns, gate_stored_fields, late_loads
from ratelake.plans.layers import LayerStore
from ratelake.plans.medallion import run_medallion
from ratelake.sources.tables import RateTables

RESPONSE = "request_id bigint, fetched_at timestamp, http_status int, content_type string, body string"
LONG = "x" * 80_000

# Bodies made up for the test: deliberately odd or broken JSON.
BODIES = {
    1: ('[{"data": "02/01/2020", "valor": ": 5,"}]', [("02/01/2020", ": 5,")]),
    2: ('[{"data": "02/01/2020", "valor": 0.026700, "nota": ":7"}]', [("02/01/2020", "0.026700")]),
    3: (json.dumps([{"data": LONG, "valor": "1"}]), [(LONG, "1")]),
    4: ('[{"data": "02/01/2020", "valor": "1"}] xyz', []),
    5: ('[{"data": "a", "valor": "1"}][{"data": "b", "valor": "2"}]', []),
    6: (json.dumps(['{"data": "a", "valor": "1"}']), []),
    7: ('[{"data": "quote \\" and: 3, ", "valor": -1.50e2}]', [('quote " and: 3, ', "-1.50e2")]),
}


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame([(k, None, 200, "application/json", b) for k, (b, _) in BODIES.items()], RESPONSE)


def test_records_come_as_delivered(spark, responses):
    rows = source_json_records(landed_responses(responses)).orderBy("request_id", "record_no").collect()
    got = {k: [(r.data, r.valor) for r in rows if r.request_id == k] for k in BODIES}
    assert got == {k: want for k, (_, want) in BODIES.items()}


def test_text_after_the_json_and_strings_as_records_are_invalid(spark, responses):
    requests = spark.createDataFrame(
        [(k, 1, "02/01/2020", "02/01/2020") for k in BODIES], "request_id bigint, series_id bigint, date_from string, date_to string"
    )
    outcome = {r.request_id: r.outcome for r in bronze_request_audit(landed_responses(responses), requests).collect()}
    assert {k for k, o in outcome.items() if o == "invalid_json"} == {4, 5, 6}


@pytest.mark.parametrize("fixed_time", [True, False])
def test_a_repeated_run_changes_nothing(spark, data_dir, tmp_path, fixed_time):
    import datetime as dt

    t = RateTables(spark, f"{data_dir}/sf0.001")
    some = t.requests.select("series_id").distinct().orderBy("series_id").limit(12)
    log = t.bronze.join(some, "series_id", "left_semi")
    requests = t.requests.join(some, "series_id", "left_semi")
    responses = t.responses.join(requests.select("request_id"), "request_id", "left_semi")
    store = LayerStore(str(tmp_path / "store"))

    def run():
        at = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc) if fixed_time else None
        report = run_medallion(spark, requests, responses, log, store, loaded_at=at).report.collect()
        tables = (store.bronze, store.ingest_audit, store.quarantine, store.silver, store.gold_monthly, store.gold_annual)
        return [sorted(map(str, report)), *(sorted(map(str, spark.read.parquet(p).collect())) for p in tables)]

    assert run() == run()


def test_required_columns_missing_from_a_log_and_from_records(spark):
    log = spark.createDataFrame([(1, 10, "2025-01-01"), (1, 11, "2025-01-02")], "series_id int, load_id int, loaded_at string")
    row = gate_required_columns(log.withColumn("data", log.loaded_at), "log").first()
    assert (row.load_id, row.missing, row.observed, row.passed) == (11, ["valor"], 1.0, False)

    field = "array<struct<name:string,value:string>>"
    records = spark.createDataFrame(
        [
            (1, 10, "2025-01-01", [("data", "a"), ("valor ", "1")]),
            (2, 11, "2025-01-01", [("data", "a")]),
            (2, 11, "2025-01-01", [("valor", None)]),
            (3, 12, "2025-01-01", None),
            (3, 12, "2025-01-01", []),
        ],
        f"series_id int, load_id int, loaded_at string, fields {field}",
    )
    got = {r.series_id: r.missing for r in gate_stored_fields(records, "records").collect()}
    assert got == {1: ["valor"], 2: [], 3: ["data", "valor"]}


def test_loads_overtaken_by_later_requests(spark):
    loads = [(1, "2025-01-01 10:00:00", "2025-01-05 00:00:00"), (2, "2025-01-01 10:05:00", "2025-01-04 00:00:00"),
             (3, "2025-01-03 10:00:00", "2025-01-03 11:00:00"), (4, None, "2025-01-02 00:00:00")]
    bronze = spark.createDataFrame([(9, k, a) for k, _, a in loads], "series_id int, load_id int, loaded_at string")
    requests = spark.createDataFrame([(k, r) for k, r, _ in loads if r], "request_id int, requested_at string")
    bronze = bronze.withColumn("loaded_at", bronze.loaded_at.cast("timestamp"))
    requests = requests.withColumn("requested_at", requests.requested_at.cast("timestamp"))
    assert {r.load_id: r.overtaken for r in late_loads(bronze, requests).collect()} == {1: True, 2: True, 3: False, 4: False}
