"""Plan checks: batch jobs stay JVM-side and never pair rows without a key.

A cartesian product or nested-loop join would grow with the product of two
tables, and row-wise Python evaluation would leave whole-stage code generation.
The one vectorised Python step, the rank summary of the approximate quantiles, is done
before a checkpoint, so no result's plan has any.
"""

from __future__ import annotations

import inspect

import pytest

from panelspark.plans import fundamentals, market, membership, panel, repo, studies

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def batch_jobs():
    jobs = {}
    for module in (panel, market, membership, fundamentals, repo, studies):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and "out_dir" not in params:
                jobs[name] = fn
    return jobs


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_plan_has_no_pairing_or_python(spark, sf0001, name):
    df = batch_jobs()[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [p for p in FORBIDDEN if p in plan]
    assert not found, f"{name}: {found}"


def test_panel_scan_prunes_and_pushes(spark, sf0001):
    plan = market.value_weighted_index(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1964-12-29), LessThanOrEqual(date,2022-12-31)" in plan
    assert "cusip" not in plan.split("stock_month.parquet")[0].split("FileScan")[-1]


def test_market_comparison_reads_the_stock_file_once(spark, sf001):
    plan = market.market_index_comparison(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("stock_month.parquet") == 1


def test_growth_reads_three_stock_columns(spark, sf0001):
    plan = panel.cumulative_growth(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date:date,permno:bigint,ret:double>" in plan


@pytest.mark.parametrize("job, key", [
    (repo.weighted_average_joinback, "collateral_type"), (repo.grouped_weighted_std_rate, "trade_direction"),
    (membership.rebalanced_weights, "rebalance_date"), (panel.leave_one_out_caps, "industry"),
])
def test_rows_are_not_shuffled_on_few_keys(spark, sf0001, job, key):
    """Planned as for large tables, only aggregated rows move to the few values of ``key``."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    moved = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and key in line.split("hashpartitioning(")[1].split("ENSURE")[0]]
    assert all("Aggregate(keys" in lines[i + 1] for i in moved), plan
