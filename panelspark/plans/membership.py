"""Membership-index jobs: member caps, approximations A and B and their tracking."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.calendar import years_between
from panelspark.operators import membership as M
from panelspark.operators.attribution import industry_contributions
from panelspark.operators.replication import held_returns, replicating_weights
from panelspark.plans.panel import panel_of, panel_snapshot
from panelspark.session import job_table, stored_step
from panelspark.sources.schemas import SCHEMAS
from panelspark.sources.sinks import read_written, write_table
from panelspark.sources.tables import TableSet, read_table

APPROXIMATION_COLUMNS = (
    "indno", "date", "n_constituents", "spindx", "sprtrn", "sp500_market_cap", "sp500_market_cap_norm",
    "ret_approx_A", "cumret_approx_A", "sp500_cumret", "ret_approx_B",
)

#: Panel columns that the membership indices use.
MEMBER_COLUMNS = ("permno", "date", "retx", "prc", "shrout", "market_cap")


def membership_spells_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All membership spells with typed bounds, stored as a table."""
    path = job_table(spark, "membership_spells", data_dir, out_dir)
    write_table(read_table(spark, data_dir, "membership"), path)
    return read_written(spark, path, SCHEMAS["membership"].fieldNames())


def members_on_date(spark: SparkSession, data_dir: str, as_of: str = "2019-03-01") -> DataFrame:
    """Membership spells in force on ``as_of``."""
    return M.spells_on(read_table(spark, data_dir, "membership"), as_of)


def member_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of index members on the row's date, once per index."""
    t = TableSet(spark, data_dir)
    return M.member_rows(panel_of(spark, data_dir), t.membership).select("indno", "permno", "date", "market_cap")


def member_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' total adjusted cap and member count per index and date."""
    return M.member_market_cap(panel_of(spark, data_dir), read_table(spark, data_dir, "membership"))


def membership_index_method_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximation A beside the published index."""
    return M.method_a(member_market_cap(spark, data_dir), read_table(spark, data_dir, "index_series"))


def member_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap weights of index members per date."""
    return M.member_weights(panel_of(spark, data_dir), read_table(spark, data_dir, "membership"))


def _calendar(panel: DataFrame) -> DataFrame:
    return M.rebalance_calendar(M.study_dates(panel))


def rebalanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly rebalanced member weights held unchanged between rebalances."""
    panel = panel_snapshot(spark, data_dir, *MEMBER_COLUMNS)
    weights = M.member_weights(panel, read_table(spark, data_dir, "membership"))
    return M.rebalanced_weights(weights, _calendar(panel))


def _method_b(panel: DataFrame, membership: DataFrame) -> DataFrame:
    weights = M.member_weights(panel, membership)
    grid = M.index_date_grid(membership, M.study_dates(panel))
    return M.method_b(weights, _calendar(panel), panel, grid)


def rebalance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities added and removed, and one-way turnover, at each quarterly rebalance."""
    panel = panel_snapshot(spark, data_dir, *MEMBER_COLUMNS)
    weights = M.member_weights(panel, read_table(spark, data_dir, "membership"))
    return M.rebalance_turnover(weights, _calendar(panel)).select("indno", "date", "n_added", "n_removed", "turnover")


def membership_index_method_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximation B: returns of the quarterly rebalanced cap-weighted member portfolio."""
    return _method_b(panel_snapshot(spark, data_dir, *MEMBER_COLUMNS), read_table(spark, data_dir, "membership"))


def _approximations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    panel = panel_snapshot(spark, data_dir, *MEMBER_COLUMNS)
    a = M.method_a(M.member_market_cap(panel, t.membership), t.index_series)
    return M.approximations(a, _method_b(panel, t.membership))


def membership_index_approximations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximations A and B with the published index, stored as a table."""
    path = job_table(spark, "membership_index_approximations", data_dir, out_dir)
    write_table(_approximations(spark, data_dir), path)
    return read_written(spark, path, APPROXIMATION_COLUMNS)


def membership_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-by-date gaps of A and B to the published index, B's growth and rebased level."""
    return M.comparison(_approximations(spark, data_dir))


def membership_tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-index tracking summary of approximations A and B."""
    return M.tracking_summary(_approximations(spark, data_dir), years_between(M.MEMBERSHIP_START, M.MEMBERSHIP_END))


def index_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of industries to every index's yearly return; they add up to it."""
    panel = panel_snapshot(spark, data_dir, "permno", "date", "retx", "prc", "shrout", "siccd")
    membership = read_table(spark, data_dir, "membership")
    return industry_contributions(M.member_weights(panel, membership), _calendar(panel), panel, _method_b(panel, membership))


def index_replication(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return weights of few members that tracked each index best; store what they earned later beside them."""
    panel = panel_snapshot(spark, data_dir, "permno", "date", "retx", "prc", "shrout")
    membership = read_table(spark, data_dir, "membership")
    calendar = _calendar(panel)
    weights = stored_step(M.member_weights(panel, membership), "weights")
    grid = M.index_date_grid(membership, M.study_dates(panel))
    returns = stored_step(M.method_b(weights, calendar, panel, grid), "index-returns")
    portfolios, earned = (job_table(spark, name, data_dir, out_dir) for name in ("replicating_weights", "replicating_returns"))
    write_table(replicating_weights(weights, calendar.select("rebalance_date").distinct(), panel, returns), portfolios)
    stored = read_written(spark, portfolios, ["indno", "rebalance_date", "permno", "weight", "tracking_error"])
    write_table(held_returns(stored, calendar, panel, returns), earned)
    return stored


def membership_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership spells naming unknown securities or ending before they start."""
    t = TableSet(spark, data_dir)
    known = t.stock_month.select(F.col("permno").alias("_k")).distinct()
    cols = ["permno", "indno", "mbrstartdt", "mbrenddt"]
    unknown = t.membership.join(known, F.col("permno") == F.col("_k"), "left_anti").select(
        *cols, F.lit("unknown_permno").alias("reason"))
    reversed_ = t.membership.where(F.col("mbrenddt") < F.col("mbrstartdt")).select(
        *cols, F.lit("reversed_dates").alias("reason"))
    return unknown.unionByName(reversed_)


def free_float_index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-float level per index and date: members' cap that is free to trade, over the index divisor."""
    t = TableSet(spark, data_dir)
    in_range = panel_of(spark, data_dir).where(
        F.col("date").between(F.lit(M.MEMBERSHIP_START).cast("date"), F.lit(M.MEMBERSHIP_END).cast("date")))
    return M.free_float_level(in_range, t.membership, t.table("float_factors"), t.table("index_divisors"))
