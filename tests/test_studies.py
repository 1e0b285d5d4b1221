"""Studies on small panels made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.operators.groups import connected_groups
from panelspark.operators.repo import open_positions
from panelspark.operators.studies import index_stays, membership_event_study, rolling_beta, size_deciles
from panelspark.plans.panel import typed_sql_extract

D = dt.date


def test_deciles_hold_equal_numbers_and_order_ties_by_security(spark):
    rows = [(p, D(2020, 12, 31), 1, 5.0 if p < 15 else 9.0) for p in range(20)] + [
        (30, D(2020, 12, 31), 4, 1.0), (31, D(2020, 12, 31), 1, None), (32, D(2020, 11, 30), 1, 1.0)]
    panel = spark.createDataFrame(rows, "permno long, date date, exchcd int, market_cap double")
    assert sorted(map(tuple, size_deciles(panel).collect())) == [(p, 2021, 1 + p // 2) for p in range(20)]


def test_beta_of_an_exact_line_and_of_short_or_constant_windows(spark):
    days = [D(2000 + i // 12, i % 12 + 1, 28) for i in range(30)]
    market = spark.createDataFrame([(d, 0.01 * (i % 5)) for i, d in enumerate(days)], "date date, x double")
    panel = spark.createDataFrame(
        [(1, d, 0.02 + 1.5 * 0.01 * (i % 5)) for i, d in enumerate(days)] + [(2, d, None) for d in days], "permno long, date date, ret double")
    got = {(r.permno, r.date): r for r in rolling_beta(panel, market).collect()}
    assert len(got) == 60 and got[1, days[22]].beta is None and got[2, days[29]].n_months == 0
    line = got[1, days[29]]
    assert (line.n_months, line.beta, line.alpha, line.resid_std) == (30, pytest.approx(1.5), pytest.approx(0.02), pytest.approx(0, abs=1e-6))
    flat = market.selectExpr("date", "0.01D as x")
    assert rolling_beta(panel, flat).where("beta is not null").count() == 0


def test_stays_join_touching_spells_and_leave_out_reversed_ones(spark):
    spells = [(1, 7, D(2020, 1, 1), D(2020, 1, 31)), (1, 7, D(2020, 2, 1), D(2020, 3, 31)), (1, 7, D(2020, 1, 5), D(2020, 1, 9)),
              (1, 7, D(2020, 6, 1), None), (1, 7, D(2020, 6, 1), None), (2, 7, D(2020, 5, 1), D(2020, 4, 1))]
    table = spark.createDataFrame(spells, "permno long, indno long, mbrstartdt date, mbrenddt date")
    assert sorted(map(tuple, index_stays(table).collect()), key=str) == [
        (7, 1, D(2020, 1, 1), D(2020, 3, 31)), (7, 1, D(2020, 6, 1), None)]


def test_event_study_averages_returns_above_the_market(spark):
    table = spark.createDataFrame(
        [(1, 7, D(2020, 2, 10), D(2020, 3, 10)), (2, 7, D(2020, 2, 1), None)], "permno long, indno long, mbrstartdt date, mbrenddt date")
    panel = spark.createDataFrame([(1, D(2020, 2, 28), 0.1), (2, D(2020, 2, 28), 0.3), (1, D(2020, 3, 31), 0.5), (2, D(2020, 3, 31), None)],
                                  "permno long, date date, ret double")
    market = spark.createDataFrame([(D(2020, 2, 28), 0.1), (D(2020, 3, 31), 0.2)], "date date, x double")
    got = {(r.event, r.event_month): (r.n, r.mean_abnormal, r.cum_abnormal) for r in membership_event_study(panel, table, market).collect()}
    assert len(got) == 50
    assert got["added", 0] == (2, pytest.approx(0.1), pytest.approx(0.1)) and got["added", 1] == (1, pytest.approx(0.3), pytest.approx(0.4))
    assert got["removed", -1] == (1, pytest.approx(0), pytest.approx(0)) and got["removed", 12] == (0, None, pytest.approx(0.3))


def test_groups_follow_long_chains(spark):
    pairs = [(f"n{i:03}", f"n{i + 1:03}") for i in range(150)] + [("x", "x"), ("z", "y")]
    got = dict(map(tuple, connected_groups(spark.createDataFrame(pairs, "a string, b string")).collect()))
    assert got == {f"n{i:03}": "n000" for i in range(151)} | {"x": "x", "y": "y", "z": "y"}


def test_open_positions_cover_the_tenor_and_count_repeats_once(spark):
    friday = D(2020, 1, 3)
    rows = [(1, 5, friday, 1, " received ", 10.0), (1, 5, friday, 1, " received ", 10.0), (2, 5, friday, 2, "DELIVERED", None),
            (3, 5, friday, 2, "DELIVERED", 4.0), (4, 5, friday, 3, None, 1.0), (5, 5, friday, 0, "RECEIVED", 1.0)]
    raw = spark.createDataFrame(rows, "trade_id long, dealer_id long, start_date date, tenor_days int, trade_direction string, start_leg_amount double")
    assert open_positions(raw, 3).rdd.getNumPartitions() == 3, "the caller decides how few days a task holds"
    assert sorted(map(tuple, open_positions(raw).collect())) == [(5, friday, 3, 10.0, 4.0, 6.0), (5, D(2020, 1, 4), 2, 0.0, 4.0, -4.0)]


def test_sql_extract_takes_query_dates_and_leading_columns(spark, sf0001):
    spark.range(1).createOrReplaceTempView("delistings")
    query = "SELECT permno, cast(max(dlstdt) AS timestamp) AS last, count(*) AS n FROM delistings GROUP BY permno"
    got = typed_sql_extract(spark, sf0001, query, ("last",), ("n", "last"))
    assert got.dtypes == [("n", "bigint"), ("last", "date"), ("permno", "bigint")] and got.count() > 1
    assert typed_sql_extract(spark, sf0001, query, (), ()).dtypes[1] == ("last", "timestamp")
    assert spark.table("delistings").columns == ["id"]
    spark.catalog.dropTempView("delistings")
