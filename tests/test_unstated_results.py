"""Checks for jobs whose result is not a single fixed table: tolerances, bounds, round trips."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from panelspark.operators import membership as M
from panelspark.operators.sketch import weighted_rank_summary
from panelspark.plans import membership, panel, repo
from panelspark.sources.tables import read_table
from tests.compare import duck


def test_approx_weighted_quantiles_within_rank_tolerance(spark, sf001):
    got = repo.approx_weighted_quantiles(spark, sf001).collect()
    con = duck(sf001)
    rows = con.sql("""
        SELECT dealer_id, CASE WHEN isnan(any_value(rate)) THEN NULL ELSE any_value(rate) END AS rate,
               any_value(start_leg_amount) AS w
        FROM repo_trades GROUP BY trade_id, dealer_id
    """).fetchall()
    by_dealer: dict[int, list[tuple[float, float]]] = {}
    for dealer, rate, w in rows:
        by_dealer.setdefault(dealer, [])
        if rate is not None and w is not None and w > 0:
            by_dealer[dealer].append((rate, w))
    assert {r.dealer_id for r in got} == set(by_dealer)
    for r in got:
        trades = by_dealer[r.dealer_id]
        assert r.n_trades == len(trades)
        if not trades:
            assert r.rate_quantile is None
            continue
        total = sum(w for _, w in trades)
        below = sum(w for v, w in trades if v < r.rate_quantile) / total
        upto = sum(w for v, w in trades if v <= r.rate_quantile) / total
        assert below <= r.q + 0.01 and upto >= r.q - 0.01
        assert r.rate_quantile in {v for v, _ in trades}


def test_capped_fetch_is_a_sub_multiset(spark, sf001):
    got = Counter(tuple(r) for r in panel.table_fetch_capped(spark, sf001).collect())
    table = Counter(tuple(r) for r in read_table(spark, sf001, "stock_month").select("permno", "date", "ret").collect())
    assert sum(got.values()) == min(1000, sum(table.values()))
    assert all(table[k] >= n for k, n in got.items())


def test_free_float_level_carries_factors_and_divisors(spark):
    # Made-up members, factors and divisors.
    day = lambda rows, schema: spark.createDataFrame(rows, schema).withColumn("date", F.to_date("date"))
    panel = day([(10, "2020-01-31", 5.0, 100.0), (11, "2020-01-31", -2.0, 50.0), (10, "2020-02-28", 6.0, 100.0), (10, "2020-04-30", 7.0, 100.0)],
                "permno long, date string, prc double, shrout double")
    spells = day([(10, 1, "2020-01-01"), (11, 1, "2020-01-01")], "permno long, indno long, date string").select(
        "permno", "indno", F.col("date").alias("mbrstartdt"), F.lit(None).cast("date").alias("mbrenddt"))
    factors = day([(10, "2020-01-31", 0.5), (10, "2020-01-31", 0.5), (10, "2020-03-31", 0.25)], "permno long, date string, factor double")
    divisors = day([(1, "2020-01-31", 2.0), (1, "2020-03-31", 4.0)], "indno long, date string, divisor double")
    got = {str(r.date): (r.n_constituents, r.index_level) for r in M.free_float_level(panel, spells, factors, divisors).collect()}
    assert got == {"2020-01-31": (2, (5 * 100 * 0.5 + 2 * 50) / 2), "2020-02-28": (1, 6 * 100 * 0.5 / 2), "2020-04-30": (1, 7 * 100 * 0.25 / 4)}


def test_free_float_index_has_a_level_from_the_base_date_on(spark, sf001):
    level = membership.free_float_index_level(spark, sf001)
    assert level.count() > 0 and level.where("divisor is null").count() == 0
    assert level.where("index_level is null and float_market_cap is not null").count() == 0


def test_rank_summary_in_chunks_keeps_the_error_bound_and_the_weight(spark):
    # Made-up rows: value i with weight 1 + i % 3, in one partition.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        rows = spark.range(0, 5000, 1, 1).selectExpr("cast(id * 7919 % 5000 as double) as v", "cast(1 + id % 3 as double) as w", "'a' as g")
        kept = sorted((r.v, r.mass) for r in weighted_rank_summary(rows, "v", "w", ["g"], 0.05, chunk_rows=1000).collect())
        weights = sorted((r.v, r.w) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    total = sum(w for _, w in weights)
    assert len(kept) == 5 * 20 and sum(m for _, m in kept) == total
    for v, _ in kept:
        exact, summed = (sum(w for x, w in side if x <= v) for side in (weights, kept))
        assert 0 <= exact - summed < 0.05 * total


def test_rank_summary_shortens_groups_that_lie_in_many_partitions(spark):
    # Made-up rows: 50 groups of 400, a few of each in every partition.
    rows = spark.range(0, 20_000, 1, 40).selectExpr("id * 7919 % 20000 as i").repartition(40).selectExpr(
        "i % 50 as g", "cast(i as double) as v", "cast(1 + i % 3 as double) as w")
    kept = weighted_rank_summary(rows, "v", "w", ["g"], 0.05).groupBy("g").agg(
        F.count(F.lit(1)).alias("points"), F.sum("n").alias("n"), F.sum("mass").alias("mass")).collect()
    weights = {r.g: r.w for r in rows.groupBy("g").agg(F.sum("w").alias("w")).collect()}
    assert len(kept) == 50 and all(r.points <= 21 and r.n == 400 and r.mass == weights[r.g] for r in kept)
