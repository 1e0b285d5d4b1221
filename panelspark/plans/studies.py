"""Studies on the panel and its reference tables: size and value, betas, index events, identifiers and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import factors, studies as S
from panelspark.operators.fundamentals import primary_links
from panelspark.operators.groups import connected_groups
from panelspark.operators.similarity import best_matches, plain_name
from panelspark.operators.timeline import security_timeline as timeline
from panelspark.plans.panel import panel_of, panel_snapshot
from panelspark.session import job_table
from panelspark.sources.sinks import read_written, write_table
from panelspark.sources.tables import TableSet, read_table


def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_series").select(F.col("caldt").alias("date"), F.col("vwretd").alias("x"))


def size_decile_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-weighted indices of ten size groups, formed anew every December."""
    return S.size_decile_indices(panel_snapshot(
        spark, data_dir, "permno", "date", "exchcd", "ret", "retx", "shrout", "altprc", "market_cap"))


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's market beta over its trailing sixty months."""
    return S.rolling_beta(panel_of(spark, data_dir), _market(spark, data_dir))


def membership_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns above the market around additions to and removals from the indices."""
    panel = panel_snapshot(spark, data_dir, "permno", "date", "ret")
    return S.membership_event_study(panel, read_table(spark, data_dir, "membership"), _market(spark, data_dir))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer of every company and security identifier, over links and the stock file."""
    t = TableSet(spark, data_dir)
    name = lambda kind, column: F.concat(F.lit(f"{kind}:"), F.col(column).cast("string"))
    stock = t.stock_month.select("permno", "permco").distinct().select(
        F.array_compact(F.array(name("permno", "permno"), name("permco", "permco"))).alias("ids"))
    links = t.link_table.where(F.col("linktype").startswith("L")).select(F.array_compact(F.array(
        name("gvkey", "gvkey"), name("permno", "lpermno"), name("permco", "lpermco"))).alias("ids"))
    pairs = stock.unionByName(links).where(F.size("ids") > 0).select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b"))
    groups = connected_groups(pairs.distinct()).withColumnRenamed("group_id", "issuer_id")
    return groups.join(groups.groupBy("issuer_id").agg(F.count(F.lit(1)).alias("n_ids")), "issuer_id").select("id", "issuer_id", "n_ids")


def unlinked_company_matches(spark: SparkSession, data_dir: str, percent: int = 70) -> DataFrame:
    """Securities whose names are most like those of a company that no usable link names."""
    t = TableSet(spark, data_dir)
    linked = primary_links(t.link_table).where("permno IS NOT NULL").select("gvkey")
    companies = t.fundamentals.join(linked, "gvkey", "left_anti").select("gvkey", plain_name(F.col("conm")).alias("name"))
    return best_matches(companies, t.name_history.select("permno", plain_name(F.col("comnam")).alias("name")), "gvkey", "permno", percent)


def security_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a security's name, companies and index memberships don't change."""
    t = TableSet(spark, data_dir)
    return timeline(t.name_history, t.link_table, t.membership)


def size_value_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort securities yearly by size and value, store the groups, and store and return their monthly returns and factors."""
    t = TableSet(spark, data_dir)
    panel = panel_snapshot(spark, data_dir, "permno", "date", "exchcd", "ret", "shrout", "altprc", "market_cap")
    groups, returns = (job_table(spark, name, data_dir, out_dir) for name in ("size_value_groups", "size_value_factors"))
    write_table(factors.size_value_groups(panel, t.link_table, t.fundamentals), groups)
    members = read_written(spark, groups, ["permno", "year", "group_name"])
    write_table(factors.size_value_returns(panel, members), returns)
    return read_written(spark, returns, ["date", *factors.SIZE_VALUE_GROUPS, "smb", "hml"])


def characteristic_premia(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return monthly regressions of returns on size, value and momentum; store the premia's averages beside them."""
    t = TableSet(spark, data_dir)
    panel = panel_snapshot(spark, data_dir, "permno", "date", "ret", "market_cap")
    monthly, averages = (job_table(spark, name, data_dir, out_dir) for name in ("monthly_premia", "average_premia"))
    write_table(factors.monthly_premia(factors.characteristics(panel, t.link_table, t.fundamentals)), monthly)
    stored = read_written(spark, monthly, ["date", "n", "intercept", *factors.CHARACTERISTICS])
    write_table(factors.average_premia(stored), averages)
    return stored
