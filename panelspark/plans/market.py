"""Market-index jobs: equal- and value-weighted indices and their tracking of published series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.calendar import years_between
from panelspark.operators import indices
from panelspark.operators.describe import correlation_matrix
from panelspark.operators.panel import DEFAULT_END, DEFAULT_START, PANEL_COLUMNS
from panelspark.operators.timeseries import level_returns
from panelspark.plans.panel import panel_of, store_panel
from panelspark.session import job_table
from panelspark.sources.schemas import SCHEMAS
from panelspark.sources.sinks import read_written, write_table
from panelspark.sources.tables import read_table

COMPARISON_COLUMNS = (
    "date", "vwretd", "vwretx", "ewretd", "ewretx", "totval", "totcnt",
    "vwretd_manual", "vwretx_manual", "totval_manual", "ewretd_manual", "ewretx_manual", "totcnt_manual",
)


def equal_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted returns and security count per panel date."""
    return indices.equal_weighted_index(panel_of(spark, data_dir)).select("date", "ewretd", "ewretx", "totcnt")


def value_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-month-cap weighted returns and total cap per panel date (first date dropped)."""
    return indices.value_weighted_index(panel_of(spark, data_dir)).select("date", "vwretd", "vwretx", "totval")


def _comparison(panel: DataFrame, published: DataFrame) -> DataFrame:
    return indices.compare_with_published(published, indices.market_indices_by_group(panel))


def market_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published market series beside the rebuilt ones, by calendar month."""
    return _comparison(panel_of(spark, data_dir), read_table(spark, data_dir, "index_series"))


def market_index_tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, sign agreement, correlation, cumulative gap and count gap per market series."""
    comp = market_index_comparison(spark, data_dir)
    return indices.tracking_report(comp, years_between(DEFAULT_START, DEFAULT_END))


def market_index_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole market-index job: store the panel, rebuild both indices, store the comparison.

    The stored panel is read back for the indices, so the comparison is computed
    from exactly the table that is stored (``market_index_panel``).
    """
    panel_path = job_table(spark, "market_index_panel", data_dir, out_dir)
    store_panel(panel_of(spark, data_dir), panel_path)
    panel = read_written(spark, panel_path, PANEL_COLUMNS)
    comp_path = job_table(spark, "market_index_comparison", data_dir, out_dir)
    write_table(_comparison(panel, read_table(spark, data_dir, "index_series")), comp_path)
    return read_written(spark, comp_path, COMPARISON_COLUMNS)


def exchange_market_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal- and value-weighted indices per exchange code and date, in one aggregate."""
    return indices.market_indices_by_group(panel_of(spark, data_dir), ["exchcd"]).select(
        "exchcd", "date", "vwretd", "vwretx", "totval", "ewretd", "ewretx", "totcnt")


def index_series_extract(spark: SparkSession, data_dir: str, start_date: str = DEFAULT_START,
                         end_date: str = DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """Published index rows within a closed date range, stored as a table."""
    rows = read_table(spark, data_dir, "index_series").where(
        F.col("caldt").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    path = job_table(spark, "index_series_extract", data_dir, out_dir)
    write_table(rows, path)
    return read_written(spark, path, SCHEMAS["index_series"].fieldNames())


def index_level_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month returns implied by the published index levels."""
    s = read_table(spark, data_dir, "index_series").select("caldt", "spindx", "vwindd")
    s = level_returns(s, "spindx", "caldt", "spindx_ret")
    s = level_returns(s, "vwindd", "caldt", "vwindd_ret")
    return s.select("caldt", "spindx", "spindx_ret", "vwindd_ret")


def published_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the published monthly return series."""
    return correlation_matrix(read_table(spark, data_dir, "index_series"),
                              ["vwretd", "vwretx", "ewretd", "ewretx", "sprtrn"])
