"""What was known when, statements of balances, stored sketches, and series published twice: small rows and plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ratelake.operators.asof import newest_at, rates_known_at_request
from ratelake.operators.balances import balance_statements
from ratelake.operators.loads import complete_load_records, distinct_records, merge_latest_observations, passing_loads, with_previous_value
from ratelake.operators.sketches import monthly_sketches, period_quantiles
from ratelake.operators.vintages import monthly_rate_vintages
from ratelake.sources.tables import BRONZE_SCHEMA

DAY = dt.timedelta(days=1)


def test_newest_fact_at_a_time_equals_a_search(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1)

    def moment():
        return start + dt.timedelta(hours=draw.randrange(300))

    # Key 1 has most of the rows; facts and questions share many moments, and key 3 has no fact.
    facts = [(draw.choice([1, 1, 1, 2]), moment(), no, draw.random()) for no in range(120)]
    asked = [(no, draw.choice([1, 1, 1, 2, 3]), moment()) for no in range(200)]
    got = newest_at(
        spark.createDataFrame(asked, "no int, key int, at timestamp_ntz").selectExpr("no", "key", "CAST(at AS timestamp) AS at"),
        spark.createDataFrame(facts, "key int, since timestamp_ntz, id int, value double").selectExpr("key", "CAST(since AS timestamp) AS since", "id", "value"),
        ["key"], "at", ["since", "id"], bucket_seconds=36_000,
    )
    want = {no: max(((since, i) for k, since, i, _ in facts if k == key and since <= at), default=(None, None))[1] for no, key, at in asked}
    rows = got.selectExpr("no", "known.id AS id").collect()
    assert len(rows) == len(asked) and {r.no: r.id for r in rows} == want


def test_the_many_months_of_few_requests_are_not_broadcast(spark):
    start = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame(
        [(1, 5, "01/01/2020", "31/12/2024", start + DAY)],
        "request_id bigint, series_id bigint, date_from string, date_to string, requested_at timestamp",
    )
    versions = spark.createDataFrame(
        [(5, "2024-02", 3, 1.5, start, None)],
        "series_id bigint, ano_mes string, load_id bigint, taxa_acumulada_mensal double, valid_from timestamp, valid_to timestamp",
    )
    known = rates_known_at_request(requests, versions)
    plan = known._jdf.queryExecution().sparkPlan().toString().splitlines()
    on_month = [line for line in plan if "Join" in line and "ano_mes" in line and "_bucket" not in line]
    assert on_month and all("SortMergeJoin" in line for line in on_month)
    assert [(r.ano_mes, r.known_load_id, r.revisao_pp) for r in known.collect()] == [("2024-02", 3, 0.0)]


def test_latest_values_shuffle_the_log_once(spark):
    start = dt.datetime(2025, 1, 1)
    # (load, record, value, days until the load): a repeated date, a copy, and an older load with a greater number.
    log = [(1, 0, "0.1", 1), (1, 1, "0.2", 1), (1, 1, "0.2", 1), (2, 0, "0.3", 0), (3, 0, "none", 2)]
    bronze = spark.createDataFrame(
        [(5, load, no, "02/01/2024", value, start + days * DAY) for load, no, value, days in log], BRONZE_SCHEMA
    )
    latest = merge_latest_observations(bronze)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.valor, r.load_id) for r in latest.collect()] == [(0.2, 1)]


def test_previous_values_equal_a_search_and_leave_records_in_place(spark):
    draw = random.Random(11)
    start = dt.datetime(2025, 1, 1)
    # Series 1 is reloaded most; several loads share a moment, and every fifth comes hours after the one before.
    loads = [(draw.choice([1, 1, 1, 2]), no, start + dt.timedelta(minutes=20 * (no // 2) + 300 * (no // 5))) for no in range(60)]
    log = [(series, load, day, f"{day:02}/01/2024", str(draw.randrange(3)), at) for series, load, at in loads for day in (1, 2, 3) if draw.random() < 0.7]
    # Records without a series have no load before them in another hour; a load without a number is passed over.
    log += [(None, 70, 0, "01/01/2024", "1", start), (None, 71, 0, "01/01/2024", "2", start + DAY)]
    log += [(3, 80, 0, "01/01/2024", "1", start), (3, None, 0, "01/01/2024", "2", start + DAY), (3, 81, 0, "01/01/2024", "3", start + DAY)]
    found = with_previous_value(complete_load_records(spark.createDataFrame(log + log[:9], BRONZE_SCHEMA)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    got = {(r.series_id, r.load_id, r.data.day): (r.previous_load_id, r.previous_valor) for r in found.collect()}
    want = {(None, 70, 1): (None, None), (None, 71, 1): (None, None), (3, 80, 1): (None, None), (3, None, 1): (80, 1.0), (3, 81, 1): (80, 1.0)}
    for series, load, day, _, _, at in log[:-5]:
        before = [(t, no, float(value)) for s, no, d, _, value, t in log[:-5] if s == series and d == day and (t, no) < (at, load)]
        want[series, load, day] = max(before, default=(None, None, None))[1:]
    assert got == want
    assert "Join" not in plan and all("_b" not in line for line in plan.splitlines() if "Exchange" in line)


def test_known_passing_loads_are_not_searched_again(spark):
    at = dt.datetime(2025, 1, 1)
    days = [f"{day:02}/01/2024" for day in range(1, 13)]
    # Load 2 fails a gate, load 3 changes one value, and load 1 was appended twice.
    values = {1: ["0.1"] * 12, 2: ["9"] * 12, 3: ["0.1"] * 11 + ["0.2"]}
    log = [(5, load, no, day, value, at + load * DAY) for load, of in values.items() for no, (day, value) in enumerate(zip(days, of))]
    bronze = spark.createDataFrame(log + log[:12], BRONZE_SCHEMA)
    passing = spark.createDataFrame(passing_loads(distinct_records(bronze)).collect(), "series_id bigint, load_id bigint")
    known = monthly_rate_vintages(bronze, passing)
    assert "RLIKE" in (plan := known._jdf.queryExecution().optimizedPlan().toString()) and "missing_dates" not in plan
    rows = sorted(known.collect())
    assert rows == sorted(monthly_rate_vintages(bronze).collect()) and [(r.load_id, r.dias_uteis) for r in rows] == [(1, 12), (3, 12)]


def test_statements_equal_a_day_by_day_account(spark):
    draw = random.Random(7)
    first, last = dt.date(2020, 2, 3), dt.date(2020, 8, 14)
    # No rates at weekends nor in May.
    days = [first + n * DAY for n in range((last - first).days + 1)]
    rates = {d: draw.uniform(0, 0.2) for d in days if d == last or (d.weekday() < 5 and d.month != 5)}
    ledger = [(draw.choice([1, 1, 1, 2]), dt.date(2019, 12, 20) + draw.randrange(280) * DAY, draw.uniform(1, 1000)) for _ in range(80)]
    ledger += [(3, dt.date(2020, 8, 31), 10.0), (4, dt.date(2020, 9, 1), 10.0)]

    want = {}
    for account in {a for a, *_ in ledger}:
        booked = defaultdict(float)
        for a, day, amount in ledger:
            if a == account:
                booked[day] += amount
        day, balance = min(booked).replace(day=1), 0.0
        while day <= dt.date(2020, 8, 31):
            row = want.setdefault((account, f"{day:%Y-%m}"), [balance, 0.0, 0.0, 0.0])
            grown = balance * rates.get(day, 0.0) / 100
            balance += grown + booked[day]
            row[1], row[2], row[3] = row[1] + booked[day], row[2] + grown, balance
            day += DAY

    got = balance_statements(
        spark.createDataFrame(ledger, "account int, data date, amount double"), spark.createDataFrame(list(rates.items()), "data date, valor double")
    ).collect()
    assert {(r.account, r.ano_mes) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert [r.opening, r.debits, r.interest, r.closing] == pytest.approx(want[r.account, r.ano_mes], abs=1e-6)
        assert r.interest == 0 or r.ano_mes != "2020-05"


def test_no_rates_give_no_statements(spark):
    ledger = spark.createDataFrame([(1, dt.date(2020, 1, 1), 5.0)], "account int, data date, amount double")
    assert balance_statements(ledger, spark.createDataFrame([], "data date, valor double")).count() == 0


def test_quantiles_of_every_period_stay_within_their_error(spark):
    draw = random.Random(11)
    # Months of very different size and scale, one of them with a single value; April is absent.
    sizes = {"2020-01": 4000, "2020-02": 1, "2020-03": 9000, "2020-05": 700, "2020-06": 3000}
    values = {m: [round(draw.gauss(i, 1 + i), 2) for _ in range(n)] for i, (m, n) in enumerate(sizes.items())}
    silver = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs], "ano_mes string, valor double")
    got = period_quantiles(monthly_sketches(silver)).collect()
    assert len(got) == 15
    for r in got:
        inside = sorted(v for m, vs in values.items() if r.mes_inicio <= m <= r.mes_fim for v in vs)
        assert r.n == len(inside) and r.p10 <= r.p50 <= r.p90
        for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            ranks = [no for no, v in enumerate(inside, 1) if v == value]
            assert min(abs(rank - q * r.n) for rank in ranks) <= 0.02 * r.n + 1
