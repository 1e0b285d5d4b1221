"""Jobs on company fundamentals, company prices and company-to-security links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import fundamentals as FU
from panelspark.operators.reconcile import key_overlap_stats, set_difference
from panelspark.operators.timeseries import resample_last_freq
from panelspark.plans.panel import panel_of
from panelspark.sources.tables import TableSet, read_table

#: Tickers looked up by default.
DEFAULT_TICKERS = ("A", "B", "C", "D", "E", "AB")


def primary_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable primary company-to-security links."""
    return FU.primary_links(read_table(spark, data_dir, "link_table"))


def linked_fundamentals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their company's latest annual assets and liabilities via the valid link."""
    t = TableSet(spark, data_dir)
    return FU.linked_fundamentals(panel_of(spark, data_dir), t.link_table, t.fundamentals)


def link_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of stock-file securities and linked securities on distinct keys."""
    t = TableSet(spark, data_dir)
    return key_overlap_stats(t.stock_month, t.link_table, ["permno"], ["lpermno"])


def fundamentals_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-format fundamentals with the same month's price and shares."""
    t = TableSet(spark, data_dir)
    return FU.fundamentals_with_prices(t.fundamentals, t.security_month).select(
        "gvkey", "datadate", "tic", "conm", "at", "lt", "prccm", "cshoq")


def fundamentals_by_tickers(spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_TICKERS) -> DataFrame:
    """Fundamentals identifiers for a list of tickers bound as a parameter."""
    return FU.by_tickers(spark, read_table(spark, data_dir, "fundamentals"), tickers)


def fundamentals_format_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-format company-year values absent, identically, from the summary format."""
    f = read_table(spark, data_dir, "fundamentals")
    cols = ["gvkey", "datadate", "at", "lt"]
    left = FU.in_format(f, FU.STANDARD_FORMAT).select(*cols)
    right = FU.in_format(f, FU.SUMMARY_FORMAT).select(*cols)
    return set_difference(left, right, cols)


def quarterly_last_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company prices and shares resampled to quarters: last non-NULL value, empty quarters kept."""
    sm = read_table(spark, data_dir, "security_month")
    out = resample_last_freq(sm, ["gvkey"], "datadate", ["prccm", "cshoq"], "QE")
    return out.select("gvkey", F.col("period").alias("quarter_end"), "prccm", "cshoq")
