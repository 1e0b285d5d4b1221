"""Properties that must hold on the sample tables, whatever their values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panelspark.operators import indices
from panelspark.plans import market, membership, panel, repo
from panelspark.sources.tables import read_table


def test_member_weights_sum_to_one(spark, sf001):
    w = membership.member_weights(spark, sf001)
    sums = w.groupBy("indno", "date").agg(F.sum("weight").alias("s")).where(F.col("s").isNotNull()).collect()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_exchange_indices_add_up_to_the_market(spark, sf001):
    by_exchange = market.exchange_market_indices(spark, sf001).groupBy("date").agg(
        F.sum("totcnt").alias("n"), F.sum("totval").alias("v"))
    whole_vw = {r.date: r.totval for r in market.value_weighted_index(spark, sf001).collect()}
    whole_ew = {r.date: r.totcnt for r in market.equal_weighted_index(spark, sf001).collect()}
    rows = by_exchange.collect()
    assert rows
    for r in rows:
        assert r.n == whole_ew[r.date]
        assert (r.v is None and whole_vw[r.date] is None) or math.isclose(r.v, whole_vw[r.date], rel_tol=1e-9)


def test_equal_caps_make_value_weights_equal(spark):
    # A made-up balanced panel where every security has the same cap every month.
    rows = [(dt.date(2020, m, 28), p, 100.0, 1.0, 0.01 * p * m) for m in range(1, 7) for p in range(1, 5)]
    df = spark.createDataFrame(rows, "date date, permno long, shrout double, altprc double, ret double").withColumn("retx", F.col("ret"))
    vw = {r.date: r.vwretd for r in indices.value_weighted_index(df).collect()}
    ew = {r.date: r.ewretd for r in indices.equal_weighted_index(df).collect()}
    assert all(math.isclose(vw[d], ew[d], rel_tol=1e-12) for d in vw)


def test_later_rows_do_not_change_earlier_returns(spark, sf001):
    stock = read_table(spark, sf001, "stock_month")
    names = read_table(spark, sf001, "name_history")
    delist = read_table(spark, sf001, "delistings")
    from panelspark.operators.panel import build_panel

    full = build_panel(stock, names, delist)
    cut = F.lit("2010-01-01").cast("date")
    altered = stock.withColumn("ret", F.when(F.col("date") >= cut, F.lit(0.5)).otherwise(F.col("ret")))
    changed = build_panel(altered, names, delist)
    a = {r.date: r.vwretd for r in indices.value_weighted_index(full).where(F.col("date") < cut).collect()}
    b = {r.date: r.vwretd for r in indices.value_weighted_index(changed).where(F.col("date") < cut).collect()}
    assert a == b and a


def test_distinct_dealer_estimate_within_five_percent(spark, sf001):
    est = {r.day: r for r in repo.approx_distinct_dealers_by_day(spark, sf001).collect()}
    exact = read_table(spark, sf001, "repo_trades").withColumn("day", F.col("trade_ts").cast("date")).groupBy("day").agg(
        F.count_distinct("dealer_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        assert est[r.day].n_reports == r.n
        assert abs(est[r.day].n_dealers_approx - r.d) <= max(1, round(0.05 * r.d))


def test_results_do_not_depend_on_input_partitioning(spark, sf001, tmp_path):
    stock = read_table(spark, sf001, "stock_month")
    shuffled = str(tmp_path / "data")
    for name in ("name_history", "delistings"):
        read_table(spark, sf001, name).write.parquet(f"{shuffled}/{name}.parquet")
    stock.repartition(13).write.parquet(f"{shuffled}/stock_month.parquet")
    a = sorted(tuple(r) for r in panel.cumulative_growth(spark, sf001).collect())
    b = sorted(tuple(r) for r in panel.cumulative_growth(spark, shuffled).collect())
    assert a == b
