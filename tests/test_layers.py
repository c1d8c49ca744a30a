"""Stored layers: years read and replaced alone, Gold kept current, feeds merged, and runs judged."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ratelake.operators.loads import reconcile_feeds
from ratelake.operators.typed import add_calendar
from ratelake.plans.gold_job import read_gold
from ratelake.plans.gold_update import update_gold
from ratelake.plans.layers import Staging, new_run_store, overwrite_series
from ratelake.plans.silver_job import SILVER_OUTPUT, read_silver

LOG = "series_id bigint, load_id bigint, record_no int, data string, valor string, loaded_at timestamp"


def days(series, start, count, rate):
    return [(series, start + dt.timedelta(k), rate) for k in range(count)]


def daily(spark, rows):
    return add_calendar(spark.createDataFrame(rows, "series_id bigint, data date, valor double")).select(*SILVER_OUTPUT)


def files(path):
    path = path.removeprefix("file://").removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_rerun_replaces_a_series_in_every_year_and_nothing_else(spark):
    store = new_run_store(spark, "test-years")
    staging = Staging(spark, store)

    def write(rows, series):
        written = spark.createDataFrame([(s,) for s in series], "series_id bigint")
        return overwrite_series(daily(spark, rows), store.silver, ["data"], written, staging)

    both = [row for s in (1, 2, 3) for y in (2021, 2022, 2023) for row in days(s, dt.date(y, 3, 1), 5, 0.01)]
    write(both, (1, 2, 3))
    stored = files(store.silver)
    assert write(both, (1, 2, 3)) == 0 and files(store.silver) == stored

    # Series 1 loses 2021, changes in 2022 and stays as it is in 2023; series 3 leaves for good.
    held = {f: {r.series_id for r in spark.read.parquet(f).collect()} for f in stored}
    untouched = {f for f, series in held.items() if series <= ({1, 2} if "ano=2023" in f else {2})}
    now = days(1, dt.date(2022, 3, 1), 5, 0.02) + days(1, dt.date(2023, 3, 1), 5, 0.01)
    write(now, (1, 3))
    kept = [row for row in both if row[0] == 2]
    assert sorted((r.series_id, r.data, r.valor) for r in read_silver(spark, store).collect()) == sorted(now + kept)
    assert untouched and untouched <= files(store.silver)
    write([row for row in both if row[0] != 2], (1, 3))
    assert read_silver(spark, store).count() == len(both)

    one = read_silver(spark, store, 2022, 2022)
    assert {r.ano for r in one.collect()} == {2022} and read_silver(spark, store, 2023, 2022).count() == 0
    assert "PartitionFilters: [isnotnull(ano" in one._jdf.queryExecution().executedPlan().toString()


def log(spark, *loads):
    """A log of loads (series, load, day of loading, first date, number of dates, rate); rates may be a list."""
    rows = []
    for series, load, day, start, count, rate in loads:
        rates = rate if isinstance(rate, list) else [rate] * count
        rows += [(series, load, k, (start + dt.timedelta(k)).strftime("%d/%m/%Y"), str(r), dt.datetime(2025, 1, day)) for k, r in enumerate(rates)]
    return spark.createDataFrame(rows, LOG)


def test_gold_changes_only_where_a_load_does(spark):
    store = new_run_store(spark, "test-update")
    january, march = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    update_gold(spark, log(spark, (1, 10, 1, january, 31 + 28 + 31, 0.01), (2, 20, 1, january, 20, 0.01)), store)
    before, stored = sorted(map(tuple, read_gold(spark, store)[0].collect())), files(store.gold_monthly)
    assert len(before) == 4

    # February gets one other value; a short load leaves series 2 with a month that is too thin.
    news = log(spark, (1, 11, 2, dt.date(2022, 2, 1), 28, [0.01] * 27 + [0.03]), (2, 21, 2, march, 5, 0.01))
    report = {(r.series_id, r.ano_mes): (r.changed_dates, r.published) for r in update_gold(spark, news, store).collect()}
    assert report == {(1, "2022-02"): (1, True), (1, "2022-03"): (0, True), (2, "2022-03"): (5, False)}
    after = sorted(map(tuple, read_gold(spark, store)[0].collect()))
    assert [r for r in after if r[:2] not in ((1, "2022-02"), (1, "2022-03"))] == [r for r in before if r[:2] not in ((1, "2022-02"), (1, "2022-03"))]
    assert read_gold(spark, store)[1].where("series_id = 1").first().dias_uteis == 90

    now = files(store.gold_monthly)
    assert now != stored and update_gold(spark, news, store).count() == 0 and files(store.gold_monthly) == now
    # An older load that comes late changes nothing that newer ones brought; a full March lets series 2 be published again.
    late = log(spark, (1, 9, 1, january, 90, 0.09), (2, 22, 3, march, 20, 0.02))
    assert {r.series_id for r in update_gold(spark, late.where("series_id = 2 OR load_id <> 9"), store).collect()} == {2}
    assert update_gold(spark, late, store).count() == 0
    assert [r.ano_mes for r in read_gold(spark, store)[0].where("series_id = 2").orderBy("ano_mes").collect()] == ["2022-01", "2022-03"]


def test_an_update_computes_touched_periods_once(spark, monkeypatch):
    store = new_run_store(spark, "test-once")
    january = dt.date(2022, 1, 1)
    # One load names no series: it reaches neither the report nor the published tables.
    update_gold(spark, log(spark, (1, 10, 1, january, 31 + 28, 0.01), (None, 30, 1, january, 31, 0.01)), store)
    plans, write = [], Staging.write

    def watched(self, df, name):
        plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return write(self, df, name)

    monkeypatch.setattr(Staging, "write", watched)
    news = log(spark, (1, 11, 2, dt.date(2022, 2, 1), 28, [0.01] * 27 + [0.03]), (None, 31, 2, january, 31, 0.02))
    report = [(r.series_id, r.ano_mes, r.changed_dates) for r in update_gold(spark, news, store).collect()]
    assert report == [(1, "2022-02", 1)]
    assert sorted((r.series_id, r.ano_mes, r.dias_uteis) for r in read_gold(spark, store)[0].collect()) == [(1, "2022-01", 31), (1, "2022-02", 28)]
    assert [(r.series_id, r.dias_uteis) for r in read_gold(spark, store)[1].collect()] == [(1, 59)]

    # The merged values are the only table with a column "changed".
    reads = {name: sum("Relation" in line and "changed#" in line for line in plan.splitlines()) for name, plan in plans}
    assert reads["months"] == 1 and reads["years"] == 1
    # Only the published tables need a copy of their rows, as their series are chosen by the gates.
    assert [name for name, _ in plans].count("rows") == 2


def test_two_feeds_make_one_history(spark):
    start = dt.date(2022, 1, 3)
    bronze = log(spark, (1, 10, 2, start, 3, [0.01, 0.02, 0.03]))
    field = "array<struct<name:string,value:string>>"
    rows = [
        ("03/01/2022", "0.0100", 1), ("04/01/2022", "0.05", 1), ("05/01/2022", "0.05", 3), ("06/01/2022", "0.06", 1),
    ]
    records = [(1, 20 + at, k, [("valor ", "9"), ("data", d), ("valor", v), ("valor", "8")], dt.datetime(2025, 1, at)) for k, (d, v, at) in enumerate(rows)]
    records += [(1, 30, 0, None, dt.datetime(2025, 1, 9)), (1, 30, 1, [("Data", "07/01/2022"), ("valor", "1")], dt.datetime(2025, 1, 9))]
    feed = spark.createDataFrame(records, f"series_id bigint, load_id bigint, record_no int, fields {field}, loaded_at timestamp")
    got = {r.data.day: (r.valor, r.source, r.status) for r in reconcile_feeds(bronze, feed).collect()}
    assert got == {
        3: (0.01, "bronze_observations", "agree"), 4: (0.02, "bronze_observations", "conflict"),
        5: (0.05, "bronze_records", "conflict"), 6: (0.06, "bronze_records", "only_records"),
    }


def runs(spark):
    """Made-up windows of two runs: good, failing Silver, failing Gold, rejected, and without an answer."""
    start, end = "03/01/2022", "28/01/2022"
    requests = [(k, k, start, end, dt.datetime(2025, 1, 1), "a" if k < 5 else None, 1) for k in range(1, 7)]
    requests += [(7, 5, start, end, dt.datetime(2025, 1, 1, 1), "b", 2)]
    requests = spark.createDataFrame(
        requests, "request_id bigint, series_id bigint, date_from string, date_to string, requested_at timestamp, run_id string, attempt int"
    )
    body = ",".join(f'{{"data": "{d:02}/01/2022", "valor": "0.01"}}' for d in range(3, 22))
    responses = [(4, 200, "[{'data': '03/01/2022', 'valor': '1'}]"), (7, 200, f"[{body}]")]
    responses = spark.createDataFrame(
        [(k, dt.datetime(2025, 1, 1), status, "application/json", text) for k, status, text in responses],
        "request_id bigint, fetched_at timestamp, http_status int, content_type string, body string",
    )
    first = dt.date(2022, 1, 3)
    return requests, responses, log(spark, (1, 1, 1, first, 20, 0.01), (2, 2, 1, first, 20, 0.3), (3, 3, 1, first, 5, 0.01))
