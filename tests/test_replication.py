"""Index attribution and replication on small panels made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelspark.operators.attribution import industry_contributions
from panelspark.operators.membership import rebalance_calendar
from panelspark.operators.replication import closest_mix_solver, held_returns, replicating_weights
from panelspark.plans import membership

D = dt.date


@pytest.mark.parametrize("seed", range(12))
def test_mix_is_as_close_as_any(seed):
    """By convexity, no mix is shorter than the least projection of a point on the one found."""
    rng = np.random.default_rng(seed)
    points = rng.normal(0.02 * (seed % 3), 0.1, (50, 60 if seed % 2 else 12))
    points[7] = points[3]  # a repeated security
    if seed == 4:
        points[:] = 0.0
    weights = closest_mix_solver()(points)
    mix = weights @ points
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    length = np.linalg.norm(mix)
    assert length < 1e-7 or (points @ mix).min() / length >= 0.999 * length


def test_best_tracking_members_and_what_they_earn(spark):
    """The index is a quarter of security 1 and three quarters of 2; security 3 has no returns, 4 is too small."""
    days = [D(2000 + i // 12, i % 12 + 1, 28) for i in range(8)]
    ret = {1: [0.01 * (i % 4) for i in range(8)], 2: [0.02 * (i % 3) for i in range(8)]}
    panel = spark.createDataFrame([(p, d, r) for p in ret for d, r in zip(days, ret[p])], "permno long, date date, retx double")
    index = spark.createDataFrame(
        [(7, d, None if i == 0 else 0.25 * ret[1][i] + 0.75 * ret[2][i]) for i, d in enumerate(days)], "indno long, date date, ret_approx_B double")
    caps = spark.createDataFrame([(7, d, p, w) for d in days for p, w in ((1, 0.3), (2, 0.3), (3, 0.3), (4, 0.1))],
                                 "indno long, date date, permno long, weight double")
    calendar = rebalance_calendar(panel.select("date").distinct())
    found = replicating_weights(caps, calendar.select("rebalance_date").distinct(), panel, index, largest=3, months=5)
    rows = {r.permno: r for r in found.collect()}
    # January and March have too short a history
    assert {r.rebalance_date for r in rows.values()} == {days[5]} and set(rows) == {1, 2, 3}
    assert [rows[p].weight for p in (1, 2, 3)] == pytest.approx([0.25, 0.75, 0], abs=1e-4) and rows[1].tracking_error == 0
    later = held_returns(found, calendar, panel, index).orderBy("date").collect()
    assert [r.date for r in later] == days[6:]
    assert [r.portfolio_return for r in later] == pytest.approx([r.index_return for r in later], abs=1e-5)


def test_contributions_of_industries_compound(spark):
    days = [D(2020, 12, 31), D(2021, 1, 29), D(2021, 2, 26)]
    panel = spark.createDataFrame([(1, days[1], 0.1, 2834), (1, days[2], 0.2, 2834), (2, days[1], 0.3, 2899), (3, days[2], 0.5, None)],
                                  "permno long, date date, retx double, siccd int")
    weights = spark.createDataFrame([(7, days[0], 1, 0.5), (7, days[0], 2, 0.25), (7, days[0], 3, 0.25)],
                                    "indno long, date date, permno long, weight double")
    returns = spark.createDataFrame([(7, days[0], None), (7, days[1], 0.125), (7, days[2], 0.225)], "indno long, date date, ret_approx_B double")
    calendar = rebalance_calendar(returns.select("date"))
    got = {r.industry: r for r in industry_contributions(weights, calendar, panel, returns).collect()}
    assert set(got) == {28, None} and got[28].n_securities == 2 and got[None].year == 2021
    assert got[28].contribution == pytest.approx(0.125 + 1.125 * 0.1) and got[None].contribution == pytest.approx(1.125 * 0.125)
    assert got[28].index_return == pytest.approx(1.125 * 1.225 - 1) == got[28].contribution + got[None].contribution


def test_replication_of_the_sample_indices(spark, sf001, out_dir):
    rows = membership.index_replication(spark, sf001, out_dir=out_dir)
    groups = rows.groupBy("indno", "rebalance_date").agg({"weight": "sum", "permno": "count"}).collect()
    assert groups and all(g["sum(weight)"] == pytest.approx(1) and g["count(permno)"] <= 50 for g in groups)
    assert rows.where("weight < 0 OR tracking_error < 0 OR isnan(tracking_error)").count() == 0
    assert spark.read.parquet(f"{out_dir}/replicating_returns").where("portfolio_return IS NULL OR index_return IS NULL").count() == 0
