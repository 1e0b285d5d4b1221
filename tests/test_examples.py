"""Hand-computed cases for the operators, on small inputs built here.

All rows below are made up for the tests. Quantile and running-total cases run
spread over range partitions as large groups are.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelspark.functions import calendar as cal
from panelspark.functions.identifiers import cusip9, cusip_check_digit
from panelspark.operators import indices, membership as M, panel as P, reconcile, repo as R, timeseries as T
from panelspark.operators.ordered import running_totals
from panelspark.operators.weighted import (
    exact_percentiles, weighted_average, weighted_inverse_cdf, weighted_quantiles, weighted_std,
)

D = dt.date


def approx(a, b, tol=1e-4):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=tol))


@pytest.fixture(scope="module")
def small_panel(spark):
    rows = [
        (D(2020, 1, 1), 1, 100.0, 1.0, 0.0), (D(2020, 2, 1), 1, 100.0, 0.5, -0.5), (D(2020, 3, 1), 1, 100.0, 1.0, 1.0),
        (D(2020, 1, 1), 2, 200.0, 2.0, 0.0), (D(2020, 2, 1), 2, 200.0, 2.2, 0.1), (D(2020, 3, 1), 2, 200.0, 2.42, 0.1),
    ]
    return spark.createDataFrame(rows, "date date, permno long, shrout double, altprc double, ret double").withColumn(
        "retx", F.col("ret"))


def test_value_weighted_example(small_panel):
    out = {r.date: r for r in indices.value_weighted_index(small_panel).collect()}
    assert sorted(out) == [D(2020, 2, 1), D(2020, 3, 1)]
    assert approx(out[D(2020, 2, 1)].vwretd, -0.02) and approx(out[D(2020, 3, 1)].vwretd, 0.19184)
    assert approx(out[D(2020, 2, 1)].totval, 490) and approx(out[D(2020, 3, 1)].totval, 584)


def test_equal_weighted_example(small_panel):
    out = {r.date: r for r in indices.equal_weighted_index(small_panel).collect()}
    assert [approx(out[d].ewretd, v) for d, v in zip(sorted(out), (0, -0.2, 0.55))] == [True] * 3
    assert [out[d].totcnt for d in sorted(out)] == [2, 2, 2]


def test_value_weighted_lag_breaks_on_gap(spark):
    rows = [(D(2020, 1, 31), 1, 10.0, 1.0, 0.1), (D(2020, 3, 31), 1, 10.0, 1.0, 0.2),
            (D(2020, 1, 31), 2, 10.0, 1.0, 0.0), (D(2020, 2, 28), 2, 10.0, 1.0, 0.0), (D(2020, 3, 31), 2, 10.0, 1.0, 0.5)]
    df = spark.createDataFrame(rows, "date date, permno long, shrout double, altprc double, ret double").withColumn("retx", F.col("ret"))
    out = {r.date: r.vwretd for r in indices.value_weighted_index(df).collect()}
    assert approx(out[D(2020, 3, 31)], 0.5)  # permno 1 has no February row, so no weight in March


def test_delisting_rules(spark):
    rows = [(None, None, 574), (None, None, 575), (None, None, 100), (None, -0.2, 500), (0.1, -0.2, 500), (0.1, None, None)]
    df = spark.createDataFrame(rows, "ret double, dlret double, dlstcd int").withColumns(
        {"retx": F.col("ret"), "dlretx": F.col("dlret")})
    got = [r.ret for r in P.apply_delisting_returns(df).collect()]
    assert got == [-0.3, -1.0, None, -0.2, 0.1, 0.1]
    add = [r.ret_adj for r in P.apply_delisting_returns_additive(df).collect()]
    assert [None if v is None else round(v, 10) for v in add] == [None, None, None, -0.2, -0.1, 0.1]


def test_adjusted_cap_edges(spark):
    rows = [(-10.0, 2.0, 1.0, 2.0), (0.0, 1.0, 1.0, 1.0), (5.0, 1.0, 1.0, 0.0), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "prc double, shrout double, cfacshr double, cfacpr double")
    got = [(r.adj_prc, r.market_cap) for r in P.with_adjusted_market_cap(df).collect()]
    assert got == [(5.0, 10000.0), (0.0, 0.0), (None, None), (None, None)]


def test_latest_name_spell_wins(spark):
    stock = spark.createDataFrame([(D(2020, 5, 29), 1)], "date date, permno long")
    names = spark.createDataFrame(
        [(1, D(2019, 1, 1), D(2020, 12, 31), "OLD", 10, 1, None, None, 1000),
         (1, D(2020, 5, 1), D(2021, 12, 31), "NEW", 31, 1, None, None, 1000)],
        "permno long, namedt date, nameendt date, comnam string, shrcd int, exchcd int, shrcls string, naics string, siccd int")
    got = P.attach_latest_name(stock, names).collect()
    assert len(got) == 1 and got[0].comnam == "NEW" and got[0].shrcd == 31


def test_calendar_lag_example(spark):
    rows = [("A", D(1990, 1, 1), 1.0), ("A", D(1990, 2, 1), 2.0), ("A", D(1990, 3, 1), 3.0),
            ("B", D(1989, 12, 1), 12.0), ("B", D(1990, 1, 1), 1.0), ("B", D(1990, 2, 1), 2.0),
            ("B", D(1990, 3, 1), 3.0), ("B", D(1990, 4, 1), 4.0), ("B", D(1990, 6, 1), 6.0)]
    df = spark.createDataFrame(rows, "id string, date date, value double")
    out = sorted((r.id, r.date, r.value, r.L1_value) for r in T.calendar_lag(df, "value", "id").collect())
    assert len(out) == 11
    assert ("A", D(1990, 4, 30), None, 3.0) in out
    assert ("B", D(1990, 5, 31), None, 4.0) in out
    assert ("B", D(1990, 6, 1), 6.0, None) in out
    rl = {(r.id, r.date): r.L1_value for r in T.row_lag(df, ["value"], ["id"], "date").collect()}
    assert len(rl) == 9 and rl[("B", D(1990, 6, 1))] == 4.0


def test_compounding_example(spark):
    rets = [None, 0.1, None, -1.5, -1.0, 0.2]
    df = spark.createDataFrame([(1, i, r) for i, r in enumerate(rets)], "permno long, i int, ret double")
    got = [r.growth for r in T.compound(df, "ret", ["permno"], "i").orderBy("i").collect()]
    want = [None, 1.1, None, -0.55, 0.0, 0.0]
    assert all(approx(g, w) for g, w in zip(got, want))
    assert all(math.copysign(1, g) == 1 for g in got[-2:])


def test_calendar_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 10, 21, 0, 0), ), (dt.datetime(2023, 3, 31, 12, 0),)], "ts timestamp_ntz")
    out = df.select(
        cal.prev_quarter_end("ts").alias("pq"), cal.next_quarter_start("ts").alias("nq"),
        cal.month_end("ts").alias("me"), cal.quarter_end("ts").alias("qe"), cal.is_rebalance_month("ts").alias("rb"),
        cal.week_end_sunday(F.col("ts").cast("date")).alias("we"), cal.business_month_end("ts").alias("bme"),
        cal.hour_floor("ts").alias("h"),
    ).collect()
    assert (out[0].pq, out[0].nq, out[0].me, out[0].qe, out[0].rb) == (D(2019, 9, 30), D(2020, 1, 1), D(2019, 10, 31), D(2019, 12, 31), False)
    assert (out[1].pq, out[1].nq, out[1].me, out[1].qe, out[1].rb) == (D(2022, 12, 31), D(2023, 4, 1), D(2023, 3, 31), D(2023, 3, 31), True)
    assert out[0].we == D(2019, 10, 27) and out[1].bme == D(2023, 3, 31) and out[1].h == dt.datetime(2023, 3, 31, 12, 0)


def test_cusip_check_digits(spark):
    # Made-up identifiers, plus malformed ones that must give NULL.
    vals = ["03783310", "59491810", "38259P50", "0000*@#Z", "0378331", "38259p50", None]
    df = spark.createDataFrame([(v,) for v in vals], "cusip string")
    got = [(r.d, r.c9) for r in df.select(cusip_check_digit("cusip").alias("d"), cusip9("cusip").alias("c9")).collect()]
    assert [g[0] for g in got] == [0, 4, 8, 2, None, None, None]
    assert got[0][1] == "037833100"


def test_weighted_mean_and_std(spark):
    df = spark.createDataFrame([("RECEIVED", 2.0, 100.0), ("RECEIVED", 3.0, 200.0), ("DELIVERED", 2.0, 100.0)],
                               "d string, rate double, amt double")
    assert approx(weighted_average(df, "rate", "amt").first()[0], 2.5)
    g = {r.d: r.weighted_mean for r in weighted_average(df, "rate", "amt", ["d"]).collect()}
    assert approx(g["RECEIVED"], 2.6667) and approx(g["DELIVERED"], 2.0)
    z = spark.createDataFrame([("x", 2.0, 300.0), ("x", 2.0, 300.0), ("x", 2.0, 300.0), ("x", 3.0, 0.0)], "d string, rate double, amt double")
    assert approx(weighted_std(z, "rate", "amt", ["d"], (1,), ["s"]).first().s, 0.0)
    e = spark.createDataFrame([("x", v, 200.0) for v in (2.0, 2.0, 2.0, 3.0)], "d string, rate double, amt double")
    r = weighted_std(e, "rate", "amt", ["d"], (1, 0), ["s1", "s0"]).first()
    assert approx(r.s1, 0.5) and approx(r.s0, 0.4330)
    whole = weighted_std(e, "rate", "amt", [], (1,), ["s1"]).first()
    assert approx(whole.s1, 0.5)


def test_weighted_quantile_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 2.0), (None, 5.0), (9.0, 0.0)], "v double, w double")
    got = {r.q: r.quantile for r in weighted_quantiles(df, "v", "w", [0, 0.25, 0.5, 0.75, 1], []).collect()}
    assert [round(got[q], 4) for q in (0.0, 0.25, 0.5, 0.75, 1.0)] == [1.0, 1.5, 2.3333, 3.0, 3.0]


def _brute_quantile(pairs, q):
    pairs = sorted((v, w) for v, w in pairs if v is not None and w is not None and w > 0)
    if not pairs:
        return None
    total = sum(w for _, w in pairs)
    pos, s = [], 0.0
    for v, w in pairs:
        s += w
        pos.append((s - w / 2) / total)
    vals = [v for v, _ in pairs]
    if q <= pos[0]:
        return vals[0]
    if q >= pos[-1]:
        return vals[-1]
    for i in range(len(pos) - 1):
        if pos[i] <= q <= pos[i + 1]:
            if pos[i + 1] == pos[i]:
                return vals[i]
            return vals[i] + (q - pos[i]) * (vals[i + 1] - vals[i]) / (pos[i + 1] - pos[i])


def test_grouped_weighted_quantiles_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for g in range(4):
        n = [1, 3, 40, 400][g]
        for _ in range(n):
            v = rnd.choice([None, round(rnd.uniform(-1, 5), 2), 1.25])
            w = rnd.choice([None, 0.0, 10.0, round(rnd.uniform(1, 100), 1)])
            rows.append((g, v, w))
    rows += [(3, 1.25, 10.0)] * 5  # repeated identical rows
    df = spark.createDataFrame(rows, "g int, v double, w double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.g, r.q): r.quantile for r in weighted_quantiles(df, "v", "w", qs, ["g"]).collect()}
    for g in range(4):
        pairs = [(v, w) for gg, v, w in rows if gg == g]
        for q in qs:
            want = _brute_quantile(pairs, q)
            if want is None:
                assert (g, q) not in got
            else:
                assert approx(got[(g, q)], want, 1e-9), (g, q, got[(g, q)], want)


def test_inverse_cdf_meets_rank_tolerance(spark):
    import random

    rnd = random.Random(3)
    rows = [(g, round(rnd.uniform(0, 3), 1), rnd.choice([0.0, 1.0, 5.0, 50.0])) for g in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, v double, w double")
    out = weighted_inverse_cdf(df, "v", "w", [0.25, 0.5, 0.75], ["g"]).collect()
    for r in out:
        pairs = [(v, w) for g, v, w in rows if g == r.g and w > 0]
        total = sum(w for _, w in pairs)
        below = sum(w for v, w in pairs if v < r.quantile) / total
        upto = sum(w for v, w in pairs if v <= r.quantile) / total
        assert below <= r.q + 0.01 and upto >= r.q - 0.01
        assert r.quantile in {v for v, _ in pairs}


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    vals = [3.0, 1.0, None, 2.0, 2.0, 10.0, -4.5, 7.25, 2.0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 5.0)], "k string, v double")
    got = {(r.k, r.q): r.quantile for r in exact_percentiles(df, "v", [0.25, 0.5, 0.75], ["k"]).collect()}
    arr = np.array([v for v in vals if v is not None])
    for q in (0.25, 0.5, 0.75):
        assert approx(got[("a", q)], float(np.quantile(arr, q)), 1e-12)
        assert got[("b", q)] == 5.0


def test_running_totals_per_dealer(spark):
    rows = [(1 if i % 3 else 2, i, dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i % 17), None if i % 11 == 0 else float(i))
            for i in range(300)]
    df = spark.createDataFrame(rows, "dealer_id long, trade_id long, trade_ts timestamp_ntz, start_leg_amount double")
    got = {r.trade_id: (r.trade_seq, r.running_amount) for r in R.dealer_running_volume(df).collect()}
    for dealer in (1, 2):
        mine = sorted((ts, tid, amt) for d, tid, ts, amt in rows if d == dealer)
        total = 0.0
        for seq, (_, tid, amt) in enumerate(mine, start=1):
            total += amt or 0.0
            assert got[tid][0] == seq and approx(got[tid][1], total, 1e-6)


def test_running_totals_keep_null_group(spark):
    df = spark.createDataFrame([(None, 1, 1.0), (None, 2, 2.0), ("x", 1, 5.0)], "g string, o int, m double")
    got = {(r.g, r.o): r._cum_m for r in running_totals(df, ["g"], ["o"], {"m": "m"}).collect()}
    assert got == {(None, 1): 1.0, (None, 2): 3.0, ("x", 1): 5.0}


def test_leave_one_out(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 5.0), (1, 5.0), (2, 2.0), (2, 5.0), (2, 3.0), (3, None)], "g int, x double")
    got = sorted((r.g, r.x, r.loo) for r in reconcile.leave_one_out_sum(df, ["g"], "x", "loo").collect())
    assert [r[2] for r in got] == [10.0, 6.0, 6.0, 8.0, 7.0, 5.0, None]


def test_key_overlap_and_set_difference(spark):
    left = spark.createDataFrame([(k,) for k in (1, 1, 2, 2, 3, None)], "k long")
    right = spark.createDataFrame([(k,) for k in (2, 4, None)], "k long")
    s = reconcile.key_overlap_stats(left, right, ["k"]).first()
    assert (s.n_union, s.n_intersection, s.n_left, s.n_right) == (5, 2, 4, 3)
    assert (s.n_union_minus_intersection, s.n_left_minus_intersection, s.n_right_minus_intersection) == (3, 2, 1)
    assert approx(s.intersection_over_union, 0.4) and approx(s.intersection_over_left, 0.5) and approx(s.intersection_over_right, 0.6667)
    diff = sorted(r.k for r in reconcile.set_difference(left, right).collect())
    assert diff == [1, 1, 3]


def test_frequency_table(spark):
    df = spark.createDataFrame([(c,) for c in (10, 10, 11, None, None, 12)], "c int")
    got = [(r.c, r.n, round(r.cum_freq, 4)) for r in reconcile.frequency_table(df, "c").orderBy("cum_freq").collect()]
    assert got == [(10, 2, 33.3333), (None, 2, 66.6667), (11, 1, 83.3333), (12, 1, 100.0)]


def test_methods_a_and_b_example(spark):
    dates = [D(2020, 2, 28), D(2020, 3, 31), D(2020, 4, 30), D(2020, 5, 29)]
    prc = {1: [10, 20, 22, 11], 2: [30, -30, 24, 30], 3: [20, 20, 30, 33]}
    retx = {1: [None, 1.0, 0.1, -0.5], 2: [None, 0.0, -0.2, 0.25], 3: [None, 0.0, 0.5, 0.1]}
    rows = [(d, p, float(prc[p][i]), 100.0, retx[p][i], abs(prc[p][i]) * 100.0)
            for p in (1, 2, 3) for i, d in enumerate(dates)]
    panel = spark.createDataFrame(rows, "date date, permno long, prc double, shrout double, retx double, market_cap double")
    spells = spark.createDataFrame(
        [(1, 7, D(2019, 1, 1), None), (2, 7, D(2019, 1, 1), D(2020, 4, 30)), (3, 7, D(2020, 4, 30), None)],
        "permno long, indno long, mbrstartdt date, mbrenddt date")
    published = spark.createDataFrame([(d, 100.0 if i == 0 else 1.0, 0.01) for i, d in enumerate(dates)],
                                      "caldt date, spindx double, sprtrn double")
    caps = M.member_market_cap(panel, spells)
    a = {r.date: r for r in M.method_a(caps, published).collect()}
    assert [a[d].n_constituents for d in dates] == [2, 2, 3, 2]
    assert [round(a[d].sp500_market_cap_norm, 4) for d in dates] == [100, 125, 190, 110]
    assert a[dates[0]].ret_approx_A is None and approx(a[dates[3]].ret_approx_A, -0.4211)
    assert approx(a[dates[2]].cumret_approx_A, 1.9)
    weights = M.member_weights(panel, spells)
    calendar = M.rebalance_calendar(M.study_dates(panel))
    grid = M.index_date_grid(spells, M.study_dates(panel))
    b = {r.date: r.ret_approx_B for r in M.method_b(weights, calendar, panel, grid).collect()}
    assert b[dates[0]] is None and approx(b[dates[1]], 0.25)
    held = {(r.date, r.permno): r.weight for r in M.rebalanced_weights(weights, calendar).collect()}
    assert approx(held[(dates[2], 2)], 0.6) and (dates[2], 3) not in held
    assert approx(b[dates[2]], -0.08) and approx(b[dates[3]], -0.05)
    turnover = M.rebalance_turnover(weights, calendar).collect()
    assert len(turnover) == 1 and turnover[0].date == dates[1]
    assert (turnover[0].n_added, turnover[0].n_removed) == (0, 0) and approx(turnover[0].turnover, 0.15)


def test_monthly_grid_fill(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 31), 0.1), (1, D(2020, 1, 31), 0.1), (1, D(2020, 4, 30), None)],
                               "permno long, date date, ret double")
    got = sorted((r.month, r.present, r.ret) for r in T.monthly_grid_fill(df, "permno", "date", ["ret"]).collect())
    assert got == [(D(2020, 1, 1), True, 0.1), (D(2020, 2, 1), False, None), (D(2020, 3, 1), False, None), (D(2020, 4, 1), True, None)]


def test_trade_cleaning_and_quarantine(spark):
    # Made-up trade reports: messy directions, a NaN rate and a repeated report.
    rows = [(1, " received ", float("nan")), (1, " received ", float("nan")), (2, "Delivered", 1.5), (3, None, 2.0), (4, "SOLD", 1.0)]
    df = spark.createDataFrame(rows, "trade_id long, trade_direction string, rate double")
    for c in ("trade_ts", "report_ts"):
        df = df.withColumn(c, F.lit(dt.datetime(2020, 1, 2)).cast("timestamp_ntz"))
    df = df.withColumns({"start_date": F.lit(D(2020, 1, 2)), "dealer_id": F.lit(1).cast("long"),
                         "collateral_type": F.lit("UST"), "tenor_days": F.lit(1), "start_leg_amount": F.lit(10.0)})
    clean, rejected = R.split_ingest(df)
    got = sorted((r.trade_id, r.trade_direction, r.rate) for r in clean.collect())
    assert got == [(1, "RECEIVED", None), (2, "DELIVERED", 1.5)]
    assert sorted(r.trade_id for r in rejected.collect()) == [3, 4]


def test_period_label_aliases(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 30, 13, 45, 7, 123456),)], "ts timestamp_ntz")
    freqs = ["D", "B", "W", "MS", "ME", "BMS", "BME", "QS", "QE", "BQS", "BQE", "YS", "YE", "BYS", "BYE", "h", "min", "s", "ms", "us"]
    r = df.select(*[cal.period_label("ts", f).alias(f) for f in freqs]).first()
    assert r["D"] == D(2023, 12, 30) and r["B"] == D(2023, 12, 29) and r["W"] == D(2023, 12, 31)
    assert (r["MS"], r["ME"], r["BMS"], r["BME"]) == (D(2023, 12, 1), D(2023, 12, 31), D(2023, 12, 1), D(2023, 12, 29))
    assert (r["QS"], r["QE"], r["BQS"], r["BQE"]) == (D(2023, 10, 1), D(2023, 12, 31), D(2023, 10, 2), D(2023, 12, 29))
    assert (r["YS"], r["YE"], r["BYS"], r["BYE"]) == (D(2023, 1, 1), D(2023, 12, 31), D(2023, 1, 2), D(2023, 12, 29))
    assert r["h"] == dt.datetime(2023, 12, 30, 13) and r["min"] == dt.datetime(2023, 12, 30, 13, 45)
    assert r["s"] == dt.datetime(2023, 12, 30, 13, 45, 7) and r["ms"] == dt.datetime(2023, 12, 30, 13, 45, 7, 123000)
    assert r["us"] == dt.datetime(2023, 12, 30, 13, 45, 7, 123456)
    with pytest.raises(ValueError):
        cal.period_label("ts", "ns")


def test_weighted_quantile_old_style(spark):
    df = spark.createDataFrame([("g", 1.0, 1.0), ("g", 2.0, 1.0), ("g", 3.0, 2.0), ("h", 7.0, 3.0)], "k string, v double, w double")
    got = {(r.k, r.q): r.quantile for r in weighted_quantiles(df, "v", "w", [0, 0.5, 1], ["k"], old_style=True).collect()}
    assert round(got[("g", 0.5)], 4) == 2.1667 and got[("g", 0.0)] == 1.0 and got[("g", 1.0)] == 3.0
    assert got[("h", 0.5)] == 7.0
    whole = {r.q: r.quantile for r in weighted_quantiles(df.where("k = 'g'"), "v", "w", [0.5], [], old_style=True).collect()}
    assert round(whole[0.5], 4) == 2.1667


def test_set_difference_keeps_row_ids(spark):
    left = spark.createDataFrame([(0, 1, "a"), (1, 1, "a"), (2, 2, None), (3, 3, "c")], "row_id int, k int, s string")
    right = spark.createDataFrame([(2, None), (3, "x")], "k int, s string")
    got = sorted(tuple(r) for r in reconcile.set_difference(left, right, ["k", "s"], id_col="row_id").collect())
    assert got == [(0, 1, "a"), (1, 1, "a"), (3, 3, "c")]
    assert reconcile.frequency_table(left, "k", with_count=False, with_cum_freq=False).columns == ["k", "freq"]


def test_rank_summary_bounds_on_skewed_groups(spark):
    import random

    from panelspark.operators.sketch import weighted_rank_summary

    rnd = random.Random(11)
    # Made-up trades: one heavy group over many partitions, one with a single huge weight.
    rows = [(1, round(rnd.gauss(2, 1), 3), rnd.choice([1.0, 5.0, 20.0])) for _ in range(5000)]
    rows += [(2, float(i % 7), 1.0) for i in range(300)] + [(2, 9.0, 10_000.0)]
    df = spark.createDataFrame(rows, "g long, v double, w double").repartition(7)
    summary = weighted_rank_summary(df, "v", "w", ["g"], 0.01)
    pts = summary.collect()
    for g in (1, 2):
        mine = [(v, w) for gg, v, w in rows if gg == g]
        total = sum(w for _, w in mine)
        got = [(r.v, r.mass) for r in pts if r.g == g]
        assert math.isclose(sum(m for _, m in got), total, rel_tol=1e-9)
        assert len(got) <= 7 * 101
        for probe in sorted({v for v, _ in mine})[::17]:
            true = sum(w for v, w in mine if v <= probe)
            est = sum(m for v, m in got if v <= probe)
            assert true - 0.01 * total - 1e-9 <= est <= true + 1e-9


def test_resample_last_by_frequency(spark):
    rows = [("x", dt.datetime(2024, 1, 3, 9), 1.0), ("x", dt.datetime(2024, 1, 3, 17), None),
            ("x", dt.datetime(2024, 1, 2, 12), 5.0), ("x", dt.datetime(2024, 1, 17, 8), 2.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    weeks = {r.period: r.v for r in T.resample_last_freq(df, ["k"], "ts", ["v"], "W").collect()}
    assert weeks == {D(2024, 1, 7): 1.0, D(2024, 1, 14): None, D(2024, 1, 21): 2.0}
    months = {r.period: r.v for r in T.resample_last_freq(df, ["k"], "ts", ["v"], "ME").collect()}
    assert months == {D(2024, 1, 31): 2.0}
    with pytest.raises(ValueError):
        T.resample_last_freq(df, ["k"], "ts", ["v"], "ns")


def test_std_keeps_groups_without_a_usable_row(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 3.0, 1.0), ("b", None, 2.0)], "g string, v double, w double")
    got = {r.g: (r.s, r.p) for r in weighted_std(df, "v", "w", ["g"], (1, 0), ["s", "p"]).collect()}
    assert got["b"] == (None, None) and got["a"][1] == pytest.approx(1.0) and got["a"][0] == pytest.approx(2 ** 0.5)


def test_cusip_with_a_trailing_newline_has_no_check_digit(spark):
    df = spark.createDataFrame([("03783310",), ("03783310\n",)], "c string")
    assert [r.d for r in df.select(cusip_check_digit("c").alias("d")).collect()] == [0, None]
