"""Operators on small tables built here, one behaviour per test.

Every table below is made up for the test: series numbers, load ids, dates
and rates are invented, and some rows are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ratelake.errors import QualityGateError
from ratelake.functions.rates import compound_rate
from ratelake.operators import analytics, ingest, loads, quality, rollups, typed
from ratelake.plans.layers import new_run_store
from ratelake.plans.silver_job import read_silver, run_silver

BRONZE = "series_id bigint, load_id bigint, record_no int, data string, valor string, loaded_at timestamp"
T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def bronze(spark, rows):
    """rows: (series_id, load_id, data, valor[, loaded_at]); record_no is the position within the load."""
    out, pos = [], {}
    for r in rows:
        sid, lid, d, v = r[:4]
        at = r[4] if len(r) > 4 else T0 + dt.timedelta(hours=lid)
        n = pos.get(lid, 0)
        pos[lid] = n + 1
        out.append((sid, lid, n, d, v, at))
    return spark.createDataFrame(out, BRONZE)


def weekdays_of(year_from, month_from, day_from, days):
    d0 = dt.date(year_from, month_from, day_from)
    return [d0 + dt.timedelta(days=i) for i in range(days) if (d0 + dt.timedelta(days=i)).weekday() < 5]


def fmt(d: dt.date) -> str:
    return d.strftime("%d/%m/%Y")


# ----------------------------------------------------------------- compounding


@pytest.mark.parametrize(
    "rates, expected",
    [
        ([0.0267] * 15, 0.401249401249),
        ([0.0, 0.0, 0.0], 0.0),
        ([-100.0, 1.0], -100.0),
        ([2.0] * 252, 14597.493743995),
    ],
)
def test_compound_rate(spark, rates, expected):
    df = spark.createDataFrame([(r,) for r in rates], "valor double")
    got = df.agg(compound_rate("valor").alias("t")).first()["t"]
    assert got == pytest.approx(expected, rel=1e-11, abs=1e-12)


def test_compound_rate_of_zeros_is_exactly_zero(spark):
    df = spark.createDataFrame([(0.0,)] * 20, "valor double")
    assert df.agg(compound_rate("valor").alias("t")).first()["t"] == 0.0


def test_compound_exceeds_sum(spark):
    df = spark.createDataFrame([(0.05,)] * 200, "valor double")
    assert df.agg(compound_rate("valor").alias("t")).first()["t"] > 0.05 * 200


# ----------------------------------------------------------------- request windows


REQUESTS = "request_id bigint, series_id bigint, date_from string, date_to string"


@pytest.mark.parametrize(
    "date_from, date_to, weekdays, lower, upper",
    [
        ("01/01/2020", "31/12/2024", 1305, 1115, 1363),
        ("1/1/2023", "31/12/2023", 260, 222, 271),
        ("01/01/2024", "31/03/2024", 65, 55, 67),
        ("06/01/2025", "06/01/2025", 1, 0, 1),
        ("04/01/2025", "04/01/2025", 0, 0, 0),
        ("31/12/2024", "01/01/2020", 0, 0, 0),
    ],
)
def test_weekdays_and_bounds(spark, date_from, date_to, weekdays, lower, upper):
    req = spark.createDataFrame([(1, 7, date_from, date_to)], REQUESTS)
    r = ingest.expected_row_bounds(req).first()
    assert (r["weekdays"], r["lower_bound"], r["upper_bound"]) == (weekdays, lower, upper)


def test_request_urls_copy_dates_as_stored(spark):
    req = spark.createDataFrame([(1, 11, "1/7/2024", "01/01/2024")], REQUESTS)
    url = ingest.request_urls(req, "https://host/series/{series}/data").first()["url"]
    assert url == "https://host/series/11/data?formato=json&dataInicial=1/7/2024&dataFinal=01/01/2024"


# ----------------------------------------------------------------- typing


@pytest.mark.parametrize(
    "text, status, date",
    [
        ("02/01/2020", "valid", dt.date(2020, 1, 2)),
        ("2/1/2020", "valid", dt.date(2020, 1, 2)),
        ("29/02/2024", "valid", dt.date(2024, 2, 29)),
        ("31/02/2021", "malformed", None),
        ("15/13/2024", "malformed", None),
        ("2020-01-02", "malformed", None),
        (" 02/01/2020", "malformed", None),
        ("02-01-2020", "malformed", None),
        ("janeiro", "malformed", None),
        ("NaN", "malformed", None),
        ("", "missing", None),
        ("NaT", "missing", None),
        ("nan", "missing", None),
        (None, "missing", None),
    ],
)
def test_type_dates(spark, text, status, date):
    r = typed.type_dates(bronze(spark, [(1, 1, text, "0.01")])).first()
    assert (r["status"], r["data"]) == (status, date)


@pytest.mark.parametrize(
    "text, value",
    [
        ("0.026700", 0.0267),
        (" 0.0267", 0.0267),
        ("+0.026700", 0.0267),
        ("0.0267\t", 0.0267),
        ("2.6700E-02", 0.0267),
        (".5", 0.5),
        ("-0.010000", -0.01),
        ("inf", float("inf")),
        ("Infinity", float("inf")),
        ("NaN", None),
        ("nan", None),
        ("0,026700", None),
        ("-", None),
        ("n/d", None),
        ("1d", None),
        ("0x1p-4", None),
        ("", None),
        (None, None),
    ],
)
def test_type_values(spark, text, value):
    r = typed.type_values(bronze(spark, [(1, 1, "02/01/2020", text)])).first()
    assert r["valor"] == value


def test_calendar_columns(spark):
    b = bronze(spark, [(1, 1, "06/01/2025", "0.01"), (1, 1, "12/01/2025", "0.01")])
    rows = typed.silver_clean(b).orderBy("data").collect()
    assert [(r["ano"], r["mes"], r["ano_mes"], r["dia_semana"]) for r in rows] == [
        (2025, 1, "2025-01", "Segunda"),
        (2025, 1, "2025-01", "Domingo"),
    ]


# ----------------------------------------------------------------- Silver gates


def gate(spark, rows, name):
    report = quality.series_quality_report(quality.silver_audit(loads.current_load_records(bronze(spark, rows))))
    r = report.where(F.col("gate") == name).first()
    return r["observed"], r["passed"]


def test_gap_of_twelve_days_passes_thirteen_fails(spark):
    ok = [(1, 1, "06/01/2020", "0.01"), (1, 1, "18/01/2020", "0.01")]
    bad = [(1, 1, "06/01/2020", "0.01"), (1, 1, "19/01/2020", "0.01")]
    assert gate(spark, ok, "max_gap") == (12.0, True)
    assert gate(spark, bad, "max_gap") == (13.0, False)


def test_single_date_passes_gap_gate(spark):
    assert gate(spark, [(1, 1, "06/01/2020", "0.01")], "max_gap") == (None, True)


def test_null_ratio_of_exactly_one_percent_passes(spark):
    days = weekdays_of(2020, 1, 1, 200)[:100]
    rows = [(1, 1, fmt(d), "0.01") for d in days]
    rows[5] = (1, 1, fmt(days[5]), "abc")
    assert gate(spark, rows, "null_ratio") == (0.01, True)
    rows[6] = (1, 1, "", "0.01")
    assert gate(spark, rows, "null_ratio") == (0.02, False)


def test_missing_date_and_value_count_twice(spark):
    days = weekdays_of(2020, 1, 1, 20)[:10]
    rows = [(1, 1, fmt(d), "0.01") for d in days] + [(1, 1, None, None)]
    observed, passed = gate(spark, rows, "null_ratio")
    assert observed == pytest.approx(2 / 11) and not passed


def test_value_range_ends_are_inside(spark):
    rows = [(1, 1, "06/01/2020", "0"), (1, 1, "07/01/2020", "0.2")]
    assert gate(spark, rows, "value_range") == (0.0, True)
    rows.append((1, 1, "08/01/2020", "inf"))
    assert gate(spark, rows, "value_range") == (1.0, False)


def test_three_copies_of_a_date_count_two(spark):
    rows = [(1, 1, "06/01/2020", "0.01"), (1, 1, "06/01/2020", "0.02"), (1, 1, "6/1/2020", "0.01")]
    assert gate(spark, rows, "unique_dates") == (2.0, False)


def test_year_gate_tests_membership(spark):
    assert gate(spark, [(1, 1, "06/01/2021", "0.01")], "allowed_years") == (0.0, True)
    assert gate(spark, [(1, 1, "31/12/2019", "0.01"), (1, 1, "02/01/2025", "0.01")], "allowed_years") == (2.0, False)


def test_malformed_date_fails_first(spark):
    rows = [(1, 1, "2020-01-06", "0.01"), (1, 1, "07/01/2020", "0.9")]
    report = quality.series_quality_report(quality.silver_audit(loads.current_load_records(bronze(spark, rows))))
    first = report.where("first_failure").select("gate").collect()
    assert [r["gate"] for r in first] == ["date_format"]


def test_current_load_is_latest_append_not_latest_id(spark):
    late = T0 + dt.timedelta(days=3)
    rows = [(1, 5, "06/01/2020", "0.01", late), (1, 9, "06/01/2020", "0.02", T0)]
    cur = loads.current_load_records(bronze(spark, rows)).collect()
    assert [r["load_id"] for r in cur] == [5]


# ----------------------------------------------------------------- Gold


@pytest.mark.parametrize("step", [loads.distinct_records, loads.current_load_records])
def test_copies_are_dropped_where_their_load_is(spark, step):
    log = spark.range(40).selectExpr(
        "id % 2 AS series_id", "id % 4 AS load_id", "CAST(id % 20 AS int) AS record_no", "'02/01/2024' AS data", "'0.04' AS valor",
        "timestamp_seconds(id % 4) AS loaded_at",
    )
    found = step(log)
    # No task gathers the records of whole files before they are dealt out.
    first = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert first.count("HashAggregate") == 2
    assert found.count() == found.select("load_id", "record_no").distinct().count() == (20 if step is loads.distinct_records else 10)


def test_month_change_skips_absent_months(spark):
    s = spark.createDataFrame(
        [(1, dt.date(2020, 1, 6), 0.01), (1, dt.date(2020, 3, 2), 0.03)], "series_id bigint, data date, valor double"
    )
    s = typed.add_calendar(s)
    m = rollups.monthly_rollup(s).orderBy("ano_mes").collect()
    assert [r["ano_mes"] for r in m] == ["2020-01", "2020-03"]
    assert m[0]["variacao_mensal_pp"] is None and m[0]["is_base_month"]
    assert m[1]["variacao_mensal_pp"] == pytest.approx(0.02, abs=1e-12) and not m[1]["is_base_month"]


def test_annual_gate_bounds_are_inclusive(spark):
    a = spark.createDataFrame(
        [(1, 2020, 0.0), (2, 2020, 25.0), (3, 2020, 25.0000001), (4, 2020, -0.0000001)],
        "series_id bigint, ano int, taxa_acumulada_anual double",
    )
    assert sorted(r["series_id"] for r in quality.select_annual_violations(a).collect()) == [3, 4]


# ----------------------------------------------------------------- gated writes


def good_load(sid, lid, value="0.01"):
    return [(sid, lid, fmt(d), value) for d in weekdays_of(2020, 1, 1, 60)]


def test_failed_gate_keeps_previous_silver(spark):
    store = new_run_store(spark, "test-gated")
    first = bronze(spark, good_load(1, 1) + good_load(2, 2))
    r1 = run_silver(spark, first, store)
    assert r1.written_series == 2
    before = {r["series_id"]: r["n"] for r in read_silver(spark, store).groupBy("series_id").agg(F.count("*").alias("n")).collect()}

    # Series 1 gets a newer load with an out-of-range value; series 2 a newer good load.
    second = bronze(spark, good_load(1, 3, "0.5") + good_load(2, 4, "0.02"))
    r2 = run_silver(spark, first.unionByName(second), store)
    assert (r2.written_series, r2.failed_series) == (1, 1)
    after = read_silver(spark, store)
    s1 = after.where("series_id = 1")
    assert s1.count() == before[1] and s1.agg(F.max("valor")).first()[0] == pytest.approx(0.01)
    assert after.where("series_id = 2").agg(F.max("valor")).first()[0] == pytest.approx(0.02)


def test_failed_gate_raises_when_asked(spark):
    store = new_run_store(spark, "test-raise")
    with pytest.raises(QualityGateError) as err:
        run_silver(spark, bronze(spark, good_load(1, 1, "0.9")), store, raise_on_failure=True)
    assert err.value.failures[0][1] == "value_range"


def test_silver_run_counts_the_records_of_current_loads_once(spark):
    log = bronze(spark, good_load(1, 1, "0.02") + good_load(1, 2, "0.03"))
    found = run_silver(spark, log.union(log), new_run_store(spark, "test-loads")).loads.collect()
    assert [(r.series_id, r.load_id, r.records) for r in found] == [(1, 2, len(good_load(1, 2, "0.03")))]


def test_records_stored_typed_are_not_typed_again(spark):
    raw = bronze(spark, [(1, 1, "02/01/2020", " 0.02 "), (1, 1, "31/02/2020", "0.02"), (1, 1, "03/01/2020", "x")])
    stored = typed.type_records(raw)
    assert typed.type_records(stored) is stored
    assert typed.silver_clean(stored).collect() == typed.silver_clean(raw).collect()
    assert typed.unparseable_values(stored).collect() == typed.unparseable_values(raw).collect()


def test_merging_counts_restart_copies_once(spark):
    log = bronze(spark, [(1, 1, "02/01/2020", "0.02"), (1, 1, "02/01/2020", "0.03"), (1, 2, "03/01/2020", "0.01")])
    merged = loads.merge_latest_observations(log.union(log)).orderBy("data").collect()
    assert [(r.data.day, r.valor, r.load_id) for r in merged] == [(2, 0.03, 1), (3, 0.01, 2)]


# ----------------------------------------------------------------- payloads

RESPONSES = "request_id bigint, fetched_at timestamp, http_status int, content_type string, body string"


def responses(spark, bodies):
    rows = [(i + 1, T0, s, "application/json", b) for i, (s, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def test_json_records_keep_literal_text(spark):
    body = '[{"data": "02/01/2020", "valor": 0.026700}, {"data": " 03/01/2020", "valor": "0.0267 "},\n {"data": null}, {"valor": 2.6700E-02, "datafim": "x"}]'
    rows = ingest.source_json_records(ingest.landed_responses(responses(spark, [(200, body)]))).orderBy("record_no")
    got = [(r["record_no"], r["data"], r["valor"], r["has_valor"]) for r in rows.collect()]
    assert got == [
        (0, "02/01/2020", "0.026700", True),
        (1, " 03/01/2020", "0.0267 ", True),
        (2, None, None, False),
        (3, None, "2.6700E-02", True),
    ]


@pytest.mark.parametrize(
    "status, body, outcome",
    [
        (500, "<html>error</html>", "http_error"),
        (200, None, "invalid_json"),
        (200, "", "invalid_json"),
        (200, '[{"data": "02/01/2020", "valor": "0.01"', "invalid_json"),
        (200, "[]", "empty_payload"),
        (200, "{}", "empty_payload"),
        (200, "null", "empty_payload"),
        (200, '{"erro": "x"}', "invalid_json"),
        (200, "[1, 2]", "invalid_json"),
        (200, json.dumps([{"data": "02/01/2020"}]), "missing_columns"),
        (200, json.dumps([{"data": "02/01/2020", "valor": "0.01"}] * 3), "row_count"),
        (200, json.dumps([{"data": "06/01/2025", "valor": None}]), "accepted"),
    ],
)
def test_ingest_outcome(spark, status, body, outcome):
    req = spark.createDataFrame([(1, 7, "06/01/2025", "06/01/2025")], REQUESTS)
    audit = ingest.bronze_request_audit(ingest.landed_responses(responses(spark, [(status, body)])), req)
    assert audit.first()["outcome"] == outcome


@pytest.mark.parametrize("text", ["{}", " {\"data\": 1, \"valor\": 1}", "\t{}", "plain"])
def test_an_element_that_holds_json_text_is_no_object(spark, text):
    bodies = [(200, json.dumps([text])), (200, f'["{text}"]' if text == "{}" else json.dumps([text, text]))]
    parsed = ingest.landed_responses(responses(spark, bodies))
    assert [r.all_objects for r in parsed.collect()] == [False, False]


def test_records_of_accepted_bodies_need_only_the_stored_audit(spark):
    body = '[{"data": "06/01/2025", "valor": 0.010}, {"data": "07/01/2025", "valor": "0.02"}]'
    audit = spark.createDataFrame([(1, "accepted", body), (2, "http_error", body)], "request_id bigint, outcome string, body string")
    times = spark.createDataFrame([(7, 1, T0), (7, 2, T0)], "series_id bigint, load_id bigint, loaded_at timestamp")
    rows = ingest.accepted_records(audit, times).orderBy("record_no").collect()
    assert [(r.series_id, r.load_id, r.record_no, r.data, r.valor) for r in rows] == [(7, 1, 0, "06/01/2025", "0.010"), (7, 1, 1, "07/01/2025", "0.02")]


# ----------------------------------------------------------------- approximate profiles


def test_approx_quantiles_are_values_of_the_series(spark):
    vals = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(1000)]
    latest = spark.createDataFrame(vals, "series_id bigint, data date, valor double")
    r = analytics.approx_rate_quantiles(latest).first()
    assert r["n"] == 1000
    for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        rank = r[name] + 1
        assert abs(rank - q * 1000) <= 0.01 * 1000


def test_approx_distinct_dates_within_tolerance(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(600)]
    rows = [(1, 1, fmt(d), "0.01") for d in days] + [(1, 2, fmt(d), "0.02") for d in days[:300]]
    r = analytics.approx_distinct_dates(bronze(spark, rows)).first()
    assert abs(r["distinct_dates_approx"] - 600) <= 0.05 * 600 and r["raw_rows"] == 900


# ----------------------------------------------------------------- hot-series splitting


@pytest.mark.parametrize("op", ["revised_observations", "late_loads"])
def test_time_buckets_do_not_change_results(spark, data_dir, op):
    from ratelake.sources.tables import RateTables

    t = RateTables(spark, f"{data_dir}/sf0.01")
    args = (t.bronze,) if op == "revised_observations" else (t.bronze, t.requests)
    fine = getattr(loads, op)(*args, bucket_seconds=1)
    whole = getattr(loads, op)(*args, bucket_seconds=10**9)
    got, want = sorted(map(tuple, fine.collect()), key=str), sorted(map(tuple, whole.collect()), key=str)
    assert len(want) > 0 and got == want


def test_retry_chains_do_not_depend_on_buckets(spark, data_dir):
    from ratelake.sources.tables import RateTables

    t = RateTables(spark, f"{data_dir}/sf0.01")
    fine = ingest.request_retry_outcome(t.requests, t.responses, t.bronze, bucket_seconds=1)
    whole = ingest.request_retry_outcome(t.requests, t.responses, t.bronze, bucket_seconds=10**9)
    got, want = sorted(map(tuple, fine.collect()), key=str), sorted(map(tuple, whole.collect()), key=str)
    assert len(want) > 0 and got == want


# ----------------------------------------------------------------- catalogue profile

CATALOG = "series_id bigint, series_code string, title string, unit string, periodicity string, publisher string"


def test_catalog_unit_profile_flags_conflicts(spark):
    cat = spark.createDataFrame(
        [
            (1, "RS.1", "A", " % A.D. ", " D", "Statistics Office"),
            (2, "RS.2", "B", "%a.d.", "daily", "statistics office"),
            (3, "RS.3", "C", "% p.a.", "Daily", None),
            (4, "RS.4", "D", None, "d", "Monetary Dept."),
            (5, "RS.5", "E", "percent per day", "D", "Monetary Dept."),
        ],
        CATALOG,
    )
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    latest = spark.createDataFrame(
        [(1, d, 0.03) for d in days] + [(2, d, 11.5) for d in days] + [(3, d, 10.0) for d in days]
        + [(5, d, 0.0) for d in days],
        "series_id bigint, data date, valor double",
    )
    got = {r["series_id"]: r for r in analytics.catalog_unit_profile(cat, latest).collect()}
    assert [got[i]["unit_norm"] for i in range(1, 6)] == [
        "percent_per_day", "percent_per_day", "percent_per_year", None, "percent_per_day"
    ]
    assert {got[i]["periodicity_norm"] for i in got} == {"daily"}
    assert got[1]["publisher_norm"] == got[2]["publisher_norm"] == "statistics office"
    assert [got[i]["rate_scale"] for i in range(1, 6)] == ["daily", "annual", "annual", None, "daily"]
    assert [got[i]["unit_conflict"] for i in range(1, 6)] == [False, True, False, False, False]
    assert [got[i]["constant_zero"] for i in range(1, 6)] == [False, False, False, False, True]
    assert got[4]["observations"] == 0 and got[1]["observations"] == 30


def test_series_absent_from_a_run_keeps_its_rows_in_a_shared_bucket(spark):
    import os

    from ratelake.plans.layers import SERIES_BUCKETS

    store = new_run_store(spark, "test-buckets")
    many = [row for sid in range(1, 200) for row in good_load(sid, sid)]
    run_silver(spark, bronze(spark, many), store)
    before = read_silver(spark, store).groupBy("series_id").count().collect()
    assert len(before) == 199
    # A later run sees only series 1; every other series shares buckets with it or not, and keeps its rows.
    run_silver(spark, bronze(spark, good_load(1, 500, "0.02")), store)
    after = read_silver(spark, store)
    assert sorted(map(tuple, after.groupBy("series_id").count().collect())) == sorted(map(tuple, before))
    assert after.where("series_id = 1").agg(F.max("valor")).first()[0] == pytest.approx(0.02)
    years = [os.path.join(store.silver.replace("file:", ""), d) for d in os.listdir(store.silver.replace("file:", "")) if d.startswith("ano=")]
    assert years and all(0 < len(os.listdir(year)) <= SERIES_BUCKETS for year in years)
