"""Jobs that write layers: windows fetched once, outputs kept by failing series, converted series."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ratelake.operators.analytics import annual_as_daily, refetch_plan
from ratelake.operators.loads import current_loads, last_good_silver, merge_latest_observations
from ratelake.operators.typed import add_calendar
from ratelake.plans.gold_job import read_gold, run_gold
from ratelake.plans.layers import new_run_store
from ratelake.plans.retention import clear_log
from ratelake.sources.extract import Answer
from ratelake.sources.service import read_service
from ratelake.sources.tables import RateTables

BASE = "https://api.example.org/series/{series}"
GOOD = '[{"data": "02/01/2020", "valor": "0.0100"}, {"data": "03/01/2020", "valor": 0.0200}]'


def service(log: str):
    """A made-up service that notes every call: series 1 answers, 2 is unknown, 3 never answers."""

    def fetch(url: str, timeout: float) -> Answer:
        with open(log, "a", encoding="utf-8") as calls:
            calls.write(url + "\n")
        if "/series/1?" in url:
            return Answer(200, "application/json", GOOD)
        return Answer(404, "text/html", "<p>unknown</p>") if "/series/2?" in url else Answer(None, None, None, "timeout")

    return fetch


def silver(spark, days: int, rate: float, series=(1,)):
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(k), rate) for s in series for k in range(days)]
    return add_calendar(spark.createDataFrame(rows, "series_id bigint, data date, valor double"))


def test_a_month_of_ten_rows_is_complete_and_one_of_nine_is_not(spark):
    store = new_run_store(spark, "test-months")
    rows = silver(spark, 10, 0.01).unionByName(silver(spark, 9, 0.01).withColumn("series_id", F.lit(2).cast("bigint")))
    verdict = {r.series_id: r.failed_gate for r in run_gold(spark, rows, store).verdict.collect()}
    assert verdict == {1: None, 2: "month_completeness"}


def test_a_failing_series_keeps_its_gold_and_nothing_stays_staged(spark):
    store = new_run_store(spark, "test-gold")
    run_gold(spark, silver(spark, 20, 0.01, (1, 2)), store)
    before = [sorted(map(tuple, t.where("series_id = 1").collect())) for t in read_gold(spark, store)]
    second = silver(spark, 9, 0.02).unionByName(silver(spark, 20, 0.02, (2,)))
    assert run_gold(spark, second, store).published_series == 1
    monthly, annual = read_gold(spark, store)
    assert [sorted(map(tuple, t.where("series_id = 1").collect())) for t in (monthly, annual)] == before
    assert monthly.where("series_id = 2").first().media_diaria_mensal == pytest.approx(0.02)
    staged = os.listdir(store.path("_staging").removeprefix("file:"))
    assert {s.split("-")[0] for s in staged} == {"gold_audit"}


def test_annual_rates_become_daily_ones(spark):
    catalog = spark.createDataFrame([(1, " % A.A. "), (1, "%a.a."), (2, "% a.d."), (3, None)], "series_id int, unit string")
    log = spark.createDataFrame(
        [(1, "10"), (1, "n/d"), (1, None), (1, "-150"), (1, "0"), (2, "0.01"), (3, "5")], "series_id int, valor string"
    )
    got = [r.valor for r in annual_as_daily(log, catalog).collect()]
    assert float(got[0]) == pytest.approx((1.1 ** (1 / 252) - 1) * 100, rel=1e-12)
    assert got[1:3] == ["n/d", None] and [float(v) for v in got[3:]] == [-100.0, 0.0]


def test_holes_are_business_days_of_other_series(spark):
    def days(series, *numbers):
        return [(series, dt.date(2024, 1, n)) for n in numbers]

    # 1 January is a holiday; 6, 7, 13 and 14 are weekend days.
    rows = days(1, 2, 3, 4, 5, 8, 9, 10, 11, 12) + days(2, 2, 5, 10) + days(3, 6, 9, 14) + days(4, 13) + days(5, 5, 7, 8)
    got = refetch_plan(spark.createDataFrame(rows, "series_id int, data date")).orderBy("series_id", "date_from").collect()
    assert [tuple(r) for r in got] == [
        (2, "03/01/2024", "04/01/2024", 2), (2, "08/01/2024", "09/01/2024", 2),
        (3, "08/01/2024", "08/01/2024", 1), (3, "10/01/2024", "12/01/2024", 3),
    ]


def test_the_service_is_asked_only_for_windows_that_meet_the_filter(spark, tmp_path):
    # Made-up windows: asked for twice, in another year, reversed, and of another series.
    windows = [
        (1, 1, "01/01/2020", "2/1/2020"), (2, 1, "01/01/2020", "2/1/2020"), (3, 1, "03/01/2020", "31/12/2020"),
        (4, 1, "01/01/2021", "31/12/2021"), (5, 1, "31/12/2020", "01/01/2020"), (6, 2, "01/01/2020", "31/12/2020"),
    ]
    requests = spark.createDataFrame(windows, "request_id bigint, series_id bigint, date_from string, date_to string")
    log = str(tmp_path / "calls")

    def ask(**where):
        open(log, "w").close()
        read = read_service(requests, BASE, new_run_store(spark, "test-service").landed, service(log), **where)
        rows = sorted(map(tuple, read.records.collect()))
        # Reading the records does not ask again.
        assert read.asked == len(open(log, encoding="utf-8").read().split())
        return read.asked, rows

    second, third = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    both = [(1, "01/01/2020", "2/1/2020", 0, second, "0.0100"), (1, "03/01/2020", "31/12/2020", 1, third, "0.0200")]
    assert ask() == (4, both)
    assert ask(first=third, last=dt.date(2020, 12, 31)) == (2, both[1:])
    assert ask(series=[1], last=second) == (1, both[:1])


def test_clearing_the_log_changes_no_current_result(spark, data_dir):
    bronze = RateTables(spark, f"{data_dir}/sf0.01").bronze
    store = new_run_store(spark, "test-retention")
    loads = clear_log(spark, bronze, store, store.path("cleared"))
    cleared = spark.read.parquet(store.path("cleared"))
    archived = spark.read.parquet(store.archive)
    gone = loads.where("NOT kept").count()
    assert gone > 0 and archived.select("load_id").distinct().count() == gone
    assert cleared.count() + archived.count() == bronze.distinct().count()

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    for result in (current_loads, merge_latest_observations, last_good_silver):
        assert rows(result(cleared)) == rows(result(bronze))
    # A second run finds nothing to remove, and a repeated first run archives nothing twice.
    assert clear_log(spark, cleared, store, store.path("again")).where("NOT kept").count() == 0
    clear_log(spark, bronze, store, store.path("repeated"))
    assert spark.read.parquet(store.archive).count() == archived.count()
