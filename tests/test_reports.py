"""Tracking reports, daily rates and lookups against values worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
from statistics import correlation, mean

import pytest
from pyspark.sql import functions as F

from panelspark.operators import indices, membership as M, repo as R
from panelspark.operators.describe import correlation_matrix
from panelspark.operators.fundamentals import by_tickers
from panelspark.operators.timeseries import resample_last_freq, trailing_mean
from panelspark.plans.panel import point_in_time_names

D = dt.date
MONTHS = [D(2020, m, 28) for m in range(1, 7)]
PUBLISHED = [0.01, -0.02, 0.03, None, 0.02, 0.01]
REBUILT = [0.02, 0.01, 0.02, 0.05, 0.02, -0.01]


def growth(returns):
    total, out = 1.0, []
    for r in returns:
        total *= 1 + (r or 0)
        out.append(None if r is None else total)
    return out


def test_market_tracking_report(spark):
    names = indices.INDEX_RETURN_SERIES
    rows = [(d, *[p] * 4, *[m] * 4, 100, 80) for d, p, m in zip(MONTHS, PUBLISHED, REBUILT)]
    columns = ["date date", *[f"{s} double" for s in names], *[f"{s}_manual double" for s in names], "totcnt long", "totcnt_manual long"]
    report = indices.tracking_report(spark.createDataFrame(rows, ", ".join(columns)), years=0.5).collect()
    assert [r.series for r in report] == list(names)
    pairs = [(p, m) for p, m in zip(PUBLISHED, REBUILT) if p is not None]
    gap = max(abs(a - b) for a, b in zip(growth(PUBLISHED), growth(REBUILT)) if a is not None)
    for r in report:
        assert r.n_months == 5 and r.mean_abs_error == pytest.approx(0.014) and r.max_abs_error == pytest.approx(0.03)
        assert r.sign_agreement == pytest.approx(3 / 6) and r.correlation == pytest.approx(correlation(*zip(*pairs)))
        assert r.max_cum_gap_per_year == pytest.approx(gap / 0.5) and r.max_count_gap == pytest.approx(0.25)


def test_membership_comparison_and_summary(spark):
    a, b, actual = [None, 0.02, 0.01, 0.03], [None, 0.01, 0.03, 0.02], [0.05, 0.01, 0.02, 0.02]
    level = [100.0, 101.0, 103.02, 105.08]
    rows = [(7, d, n, s, r, 5.0, s * 2, x, g, h, y) for d, n, s, r, x, g, h, y in
            zip(MONTHS, (4, 5, 3, 4), level, actual, a, (None, 0.02, 0.03, 0.06), (0.05, 0.06, 0.08, 0.1), b)]
    approx = spark.createDataFrame(rows, "indno long, date date, n_constituents long, spindx double, sprtrn double, sp500_market_cap double, "
                                   "sp500_market_cap_norm double, ret_approx_A double, cumret_approx_A double, sp500_cumret double, ret_approx_B double")
    got = sorted(M.comparison(approx).collect(), key=lambda r: r.date)
    assert [r.gap_B for r in got] == [None, pytest.approx(0), pytest.approx(0.01), pytest.approx(0)]
    assert [r.gap_A_B for r in got] == [None, pytest.approx(0.01), pytest.approx(-0.02), pytest.approx(0.01)]
    assert [r.level_approx_B for r in got] == pytest.approx([100, 101, 101 * 1.03, 101 * 1.03 * 1.02])
    (s,) = M.tracking_summary(approx, years=0.25).collect()
    assert (s.n_months, s.min_constituents, s.max_constituents, s.first_level_ratio) == (4, 3, 5, 2.0)
    assert s.corr_A == pytest.approx(correlation(actual[1:], a[1:])) and s.corr_B == pytest.approx(correlation(actual[1:], b[1:]))
    assert s.mean_gap_A == pytest.approx(abs(mean(a[1:]) - mean(actual))) and s.mean_gap_B == pytest.approx(abs(mean(b[1:]) - mean(actual)))
    assert s.peak_cumret_A_per_year == pytest.approx(0.24) and s.peak_cumret_actual_per_year == pytest.approx(0.4)


def test_correlations_skip_missing_pairs(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (4.0, None, 5.0), (3.0, 7.0, 5.0)]
    got = {(r.series_a, r.series_b): r.correlation for r in correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), "abc").collect()}
    both = correlation([1, 2, 3], [2, 1, 7])
    assert got == {("a", "a"): 1, ("b", "b"): 1, ("c", "c"): None, ("a", "b"): pytest.approx(both), ("b", "a"): pytest.approx(both),
                   **{k: None for k in (("a", "c"), ("c", "a"), ("b", "c"), ("c", "b"))}}


def test_trailing_mean_needs_a_full_window(spark):
    table = spark.createDataFrame([("x", i, v) for i, v in enumerate((1.0, 2.0, 6.0, None, 4.0, 5.0, 9.0))] + [("y", 0, 1.0)], "k string, i int, v double")
    for least, want in ((None, [None, None, 3, None, None, None, 6]), (2, [None, 1.5, 3, 4, 5, 4.5, 6])):
        got = table.select("k", "i", trailing_mean("v", 3, least, ["k"], ["i"]).alias("m")).where("k = 'x'").orderBy("i").collect()
        assert [r.m for r in got] == want


def test_last_values_of_a_quarter_are_chosen_by_column(spark):
    rows = [("g", D(2020, 1, 31), 1.0, 10.0), ("g", D(2020, 3, 31), 2.0, None), ("g", D(2020, 8, 31), None, 30.0), ("g", D(2020, 7, 31), 4.0, None)]
    got = resample_last_freq(spark.createDataFrame(rows, "k string, d date, a double, b double"), ["k"], "d", ["a", "b"], "QE")
    assert sorted(map(tuple, got.collect())) == [("g", D(2020, 3, 31), 2, 10), ("g", D(2020, 6, 30), None, None), ("g", D(2020, 9, 30), 4, 30)]


def test_daily_rates_and_their_pivot(spark):
    rows = [(1, "UST", 1, 2.0, 10.0), (2, "UST", 1, 5.0, 20.0), (3, "UST", 1, None, 99.0), (4, "MBS", 1, 3.0, 0.0), (5, "EQ", 2, 7.0, 1.0), (6, None, 2, 9.0, 1.0)]
    trades = spark.createDataFrame(rows, "trade_id long, collateral_type string, d int, rate double, start_leg_amount double").withColumn(
        "trade_ts", F.make_date(F.lit(2020), F.lit(1), F.col("d")).cast("timestamp_ntz"))
    assert sorted(map(tuple, R.rate_pivot(trades, ("UST", "MBS", "EQ")).collect())) == [(D(2020, 1, 1), 4.0, None, None), (D(2020, 1, 2), None, None, 7.0)]
    last = {(r.collateral_type, r.day.day): r.last_rate for r in R.last_rate_grid(trades).collect()}
    assert last == {("UST", 1): 5, ("UST", 2): None, ("MBS", 1): 3, ("MBS", 2): None, ("EQ", 1): None, ("EQ", 2): 7}


def test_every_valid_name_gives_a_row(spark, tmp_path):
    days = [D(2020, 1, 31), D(2020, 2, 28), D(2020, 3, 31)]
    spark.createDataFrame([(d, 1) for d in [*days, days[1]]] + [(days[0], 2)], "date date, permno long").write.parquet(f"{tmp_path}/stock_month.parquet")
    spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 2, 28), "OLD"), (1, D(2020, 2, 28), D(2020, 3, 1), "NEW")],
                          "permno long, namedt date, nameendt date, comnam string").write.parquet(f"{tmp_path}/name_history.parquet")
    got = sorted((r.permno, r.date, r.comnam or "") for r in point_in_time_names(spark, str(tmp_path)).collect())
    assert got == [(1, days[0], "OLD"), *[(1, days[1], n) for n in ("NEW", "NEW", "OLD", "OLD")], (1, days[2], ""), (2, days[0], "")]


def test_tickers_are_never_read_as_sql(spark):
    strange = ["O'B", "A') OR ('1'='1", '"X"', "; DROP TABLE f", ":tickers", "a\\"]
    table = spark.createDataFrame([(D(2020, 1, 1), str(i), t) for i, t in enumerate([*strange, "ABC", None, " o'b "])], "datadate date, gvkey string, tic string")
    for i, ticker in enumerate(strange):
        assert {r.gvkey for r in by_tickers(spark, table, [ticker]).collect()} == ({"0", "8"} if i == 0 else {str(i)})
    assert by_tickers(spark, table, ["' OR TRUE --"]).count() == 0
