"""Jobs on the security panel and the raw stock file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import calendar as cal
from panelspark.functions.identifiers import cusip9, cusip_check_digit
from panelspark.operators import panel as P
from panelspark.operators import reconcile, timeseries
from panelspark.operators.columns import move_columns_to_front
from panelspark.operators.describe import describe_columns
from panelspark.operators.indices import with_lagged_cap
from panelspark.operators.weighted import weighted_quantiles
from panelspark.session import job_table, stored_step
from panelspark.sources.schemas import SOURCE_TABLES
from panelspark.sources.sinks import read_written, write_table
from panelspark.sources.sql import run_sql
from panelspark.sources.tables import TableSet, read_table

STOCK_NUMERIC_COLUMNS = ("ret", "retx", "prc", "altprc", "vol", "shrout", "cfacshr", "cfacpr")


#: Monthly prices and returns, with the date as text.
STOCK_EXTRACT = """
SELECT cusip, permno, date_format(date, 'yyyy-MM-dd') AS date, shrout, prc, ret, retx FROM stock_month
"""


def panel_of(spark: SparkSession, data_dir: str, start_date: str = P.DEFAULT_START, end_date: str = P.DEFAULT_END) -> DataFrame:
    """The panel built from the raw tables of ``data_dir`` (not stored)."""
    t = TableSet(spark, data_dir)
    return P.build_panel(t.stock_month, t.name_history, t.delistings, P.PanelSpec(start_date, end_date))


def panel_snapshot(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the panel, by default all, written once as Parquet under the checkpoint folder and read back.

    Jobs that use the panel several times (dates, caps, weights, returns) read
    this snapshot instead of re-running the scan, shuffle and joins for every
    reference; the read keeps column pruning and filter pushdown. Each call writes
    a new folder of its own, so concurrent jobs never share one; it is removed when
    the Python process ends.
    """
    return stored_step(panel_of(spark, data_dir).select(*(columns or P.PANEL_COLUMNS)), "panel")


def store_panel(panel: DataFrame, path: str) -> None:
    """Replace the stored panel, partitioned by year."""
    write_table(panel.withColumn("year", F.year("date")), path, ["year"], ["permno", "date"])


def build_security_panel(spark: SparkSession, data_dir: str, start_date: str = P.DEFAULT_START,
                         end_date: str = P.DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """Build the panel, store it partitioned by year and return the stored table.

    (permno, date) keys that repeat in the source stock file are stored beside it
    as ``security_panel_repeated_keys`` (see :func:`panel_key_check`); the panel
    itself has one row per key.
    """
    path = job_table(spark, "security_panel", data_dir, out_dir)
    stock = read_table(spark, data_dir, "stock_month")
    write_table(reconcile.duplicate_key_report(stock, ["permno", "date"]),
                job_table(spark, "security_panel_repeated_keys", data_dir, out_dir))
    store_panel(panel_of(spark, data_dir, start_date, end_date), path)
    return read_written(spark, path, P.PANEL_COLUMNS)


def adjusted_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-adjusted shares, price and market cap of every distinct stock row."""
    s = P.distinct_rows(read_table(spark, data_dir, "stock_month"))
    return P.with_adjusted_market_cap(s).select("permno", "date", "adj_shrout", "adj_prc", "market_cap")


def _stock_with_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return P.attach_same_month_delisting(P.distinct_rows(t.stock_month), t.delistings)


def delisting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns filled from delisting returns imputed by delisting code."""
    return P.apply_delisting_returns(_stock_with_delisting(spark, data_dir)).select(
        "permno", "date", "dlstcd", "dlret", "dlretx", "ret", "retx")


def delisting_returns_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns with the delisting return added, a missing one counting as 0."""
    return P.apply_delisting_returns_additive(_stock_with_delisting(spark, data_dir)).select(
        "permno", "date", "dlret_filled", "ret_adj", "retx")


def point_in_time_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock row with each name spell valid on its date (rows without one kept)."""
    t = TableSet(spark, data_dir)
    n = t.name_history.select(F.col("permno").alias("_n_permno"), "namedt", "nameendt", "comnam", "shrcd", "exchcd")
    cond = (F.col("permno") == F.col("_n_permno")) & F.col("date").between(F.col("namedt"), F.col("nameendt"))
    return t.stock_month.join(n, cond, "left").select("date", "permno", "ret", "prc", "namedt", "comnam", "shrcd", "exchcd")


def delisting_month_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock row with the delisting of the same security in the same calendar month."""
    t = TableSet(spark, data_dir)
    return P.attach_same_month_delisting(t.stock_month, t.delistings).select(
        "date", "permno", "ret", "dlstdt", "dlstcd", "dlret", "dlretx")


def stock_rows_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows that no name spell covers (dropped by the panel)."""
    t = TableSet(spark, data_dir)
    n = t.name_history.select(F.col("permno").alias("_n_permno"), "namedt", "nameendt")
    cond = (F.col("permno") == F.col("_n_permno")) & F.col("date").between(F.col("namedt"), F.col("nameendt"))
    return t.stock_month.join(n, cond, "left_anti").select("permno", "date", "ret")


def panel_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(permno, date) keys on more than one stock row, and whether the copies agree."""
    return reconcile.duplicate_key_report(read_table(spark, data_dir, "stock_month"), ["permno", "date"])


def name_spell_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive name spells of each security."""
    return reconcile.interval_gaps(read_table(spark, data_dir, "name_history"), "permno", "namedt", "nameendt")


def monthly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security on a full monthly grid from its first to last month."""
    return timeseries.monthly_grid_fill(read_table(spark, data_dir, "stock_month"), "permno", "date", ["ret"])


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit per security, compounded month by month."""
    s = P.distinct_rows(read_table(spark, data_dir, "stock_month").select("permno", "date", "ret"))
    return timeseries.compound(s, "ret", ["permno"], "date", "growth")


def calendar_lag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month calendar lag of returns, NULL after a gap, with rows added where only the lag exists."""
    s = P.distinct_rows(read_table(spark, data_dir, "stock_month").select("permno", "date", "ret"))
    return timeseries.calendar_lag(s, "ret", "permno", "date", lags=1, prefix="L")


def row_lag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous observation's return per security, ignoring calendar gaps."""
    s = P.distinct_rows(read_table(spark, data_dir, "stock_month").select("permno", "date", "ret"))
    return timeseries.row_lag(s, ["ret"], ["permno"], "date", lags=1, prefix="L")


def date_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter and month boundaries and the rebalance flag of every stock date."""
    d = read_table(spark, data_dir, "stock_month").select("date").distinct()
    return d.select(
        "date",
        cal.prev_quarter_end("date").alias("prev_quarter_end"),
        cal.next_quarter_start("date").alias("next_quarter_start"),
        cal.month_end("date").alias("month_end"),
        cal.quarter_end("date").alias("quarter_end"),
        cal.is_rebalance_month("date").alias("is_rebalance_month"),
    )


def quarter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter ends covering the stock file's span, widened to whole quarters."""
    bounds = read_table(spark, data_dir, "stock_month").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    starts = bounds.select(F.explode(F.sequence(
        F.add_months(cal.quarter_start("lo"), -3), cal.quarter_start("hi"), F.expr("INTERVAL 3 MONTHS")
    )).alias("quarter_start"))
    return starts.select(cal.quarter_end("quarter_start").alias("quarter_end"), "quarter_start")


def top_caps_on_date(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest securities by adjusted market cap on the panel's latest date.

    A top-k on (date desc, cap desc, permno) keeps at most ``k`` rows per task, and
    holds every row of the latest date that can rank; the small result is then cut
    to that date and numbered.
    """
    panel = panel_of(spark, data_dir)
    top = panel.orderBy(F.col("date").desc(), F.col("market_cap").desc_nulls_last(), F.col("permno").asc()).limit(k)
    w = Window.partitionBy().orderBy(F.col("market_cap").desc(), F.col("permno").asc())
    latest = top.withColumn("_latest", F.max("date").over(Window.partitionBy())).where(
        (F.col("date") == F.col("_latest")) & F.col("market_cap").isNotNull())
    return latest.select(F.row_number().over(w).cast("int").alias("rank"), "permno", "date", "market_cap")


def security_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct securities and rows per stock date."""
    return read_table(spark, data_dir, "stock_month").groupBy("date").agg(
        F.count_distinct("permno").alias("n_securities"), F.count(F.lit(1)).alias("n_rows"))


def stock_month_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric stock columns."""
    return describe_columns(read_table(spark, data_dir, "stock_month"), STOCK_NUMERIC_COLUMNS)


def share_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of share codes over name spells."""
    return reconcile.frequency_table(read_table(spark, data_dir, "name_history"), "shrcd")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every source table."""
    parts = [read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_fetch_capped(spark: SparkSession, data_dir: str, table: str = "stock_month",
                       columns: tuple[str, ...] = ("permno", "date", "ret"), obs: int = 1000) -> DataFrame:
    """Chosen columns of a table, at most ``obs`` rows, as a quick look."""
    return read_table(spark, data_dir, table).select(*columns).limit(obs)


def typed_sql_extract(spark: SparkSession, data_dir: str, query: str = STOCK_EXTRACT, date_columns: tuple[str, ...] = ("date",),
                      leading: tuple[str, ...] = ("date", "permno")) -> DataFrame:
    """Result of a query over the source tables, with ``date_columns`` as dates and ``leading`` columns first."""
    return move_columns_to_front(run_sql(spark, data_dir, query, date_cols=date_columns), leading)


def cusip_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored CUSIPs with their check digit and 9-character form."""
    c = read_table(spark, data_dir, "stock_month").select("cusip").where(F.col("cusip").isNotNull()).distinct()
    return c.select("cusip", cusip_check_digit("cusip").alias("check_digit"),
                    F.when(cusip_check_digit("cusip").isNotNull(), cusip9("cusip")).alias("cusip9"))


def leave_one_out_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap of each security's industry peers on its date, excluding itself."""
    panel = panel_of(spark, data_dir).select(
        "permno", "date", F.floor(F.col("siccd") / 100).cast("int").alias("industry"), "market_cap")
    return reconcile.leave_one_out_sum(panel, ["date", "industry"], "market_cap", "peer_cap").select(
        "permno", "date", "industry", "market_cap", "peer_cap")


def cross_section_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the previous-month-cap weighted median return and its quartile band.

    On the panel's earliest date no security has a lagged cap, so it has no
    weighted rows; it is dropped from the date list on the small table of dates.
    """
    panel = panel_snapshot(spark, data_dir, "permno", "date", "ret", "shrout", "altprc")
    lagged = with_lagged_cap(panel)
    dates = panel.select("date").distinct()
    dates = dates.withColumn("_first", F.min("date").over(Window.partitionBy())).where(
        F.col("date") > F.col("_first")).drop("_first")
    q = weighted_quantiles(lagged, "ret", "lag_cap", (0.25, 0.5, 0.75), ["date"])
    wide = q.groupBy("date").agg(
        *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n) for v, n in ((0.25, "lower"), (0.5, "median"), (0.75, "upper"))],
        F.max("n").alias("n_weighted"),
    )
    return dates.join(wide, "date", "left").select(
        "date", "lower", "median", "upper", F.coalesce(F.col("n_weighted"), F.lit(0)).cast("bigint").alias("n_weighted"))
