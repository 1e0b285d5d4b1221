"""The point-in-time security panel and its building blocks.

The panel is one row per (permno, date): the monthly stock row, the name spell in
force on that date, the delisting of the same calendar month, split-adjusted
shares, price and market cap, and returns filled from delisting returns.

Scale notes. Every step is keyed by ``permno``, and a security has at most one row
per month, so no key can be hot. Name spells and delistings are joined on
``permno`` with a range or month condition as a residual filter: an equi-join,
never a nested loop. Adaptive execution broadcasts them while they are small and
falls back to a sort-merge join when they grow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import month_start
from panelspark.functions.numeric import safe_div

#: Share codes kept in the panel: ordinary common shares and close equivalents.
UNIVERSE_SHARE_CODES = (10, 11, 20, 21, 40, 41, 70, 71, 73)

#: Delisting codes whose missing delisting return is imputed as -30%.
PARTIAL_LOSS_DELISTING_CODES = (500, 520, *range(551, 575), 580, 584)
PARTIAL_LOSS_RETURN = -0.3
TOTAL_LOSS_RETURN = -1.0

#: Default panel window.
DEFAULT_START = "1965-01-29"
DEFAULT_END = "2022-12-31"

PANEL_COLUMNS = (
    "date", "permno", "permco", "shrcd", "exchcd", "comnam", "shrcls", "ret", "retx", "dlret",
    "dlretx", "dlstcd", "prc", "altprc", "vol", "shrout", "cfacshr", "cfacpr", "naics", "siccd",
    "adj_shrout", "adj_prc", "market_cap",
)


@dataclass(frozen=True)
class PanelSpec:
    """Parameters of the panel: closed date range, with one warm-up month before it."""

    start_date: str = DEFAULT_START
    end_date: str = DEFAULT_END
    share_codes: tuple[int, ...] = UNIVERSE_SHARE_CODES


def within_warmup_range(date_col: Column, start_date: str, end_date: str) -> Column:
    """From one calendar month before ``start_date`` through ``end_date``, inclusive.

    The extra month supplies the first lag of the range.
    """
    return date_col.between(F.add_months(F.lit(start_date).cast("date"), -1), F.lit(end_date).cast("date"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Stock rows of the same ``permno`` and ``date`` are copies; one of each counts.

    Naming the key lets Spark read only the columns that a job uses.
    """
    return df.dropDuplicates(["permno", "date"])


def attach_latest_name(stock: DataFrame, names: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Attach the name spell with ``namedt <= date <= nameendt``; the latest spell wins.

    Overlapping spells would otherwise multiply rows; picking the greatest ``namedt``
    per (permno, date) keeps one. Rows without a spell are dropped unless
    ``keep_unmatched``.
    """
    n = names.select(
        F.col("permno").alias("_n_permno"), "namedt", "nameendt", "comnam", "shrcd", "exchcd",
        "shrcls", "naics", "siccd",
    )
    cond = (F.col("permno") == F.col("_n_permno")) & F.col("date").between(F.col("namedt"), F.col("nameendt"))
    joined = stock.join(n, cond, "left" if keep_unmatched else "inner").drop("_n_permno")
    spell_cols = ["namedt", "nameendt", "comnam", "shrcd", "exchcd", "shrcls", "naics", "siccd"]
    # One row per stock row: the spell with the greatest namedt. The window runs
    # inside the partitioning by permno, so it needs no shuffle of its own.
    w = Window.partitionBy("permno", "date").orderBy(F.col("namedt").desc_nulls_last())
    ranked = joined.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*stock.columns, *spell_cols)


def attach_same_month_delisting(stock: DataFrame, delistings: DataFrame) -> DataFrame:
    """Left join the delisting of the same permno dated in the same calendar month.

    A security delists at most once, so the join is on ``permno`` alone and the
    month test only decides whether the delisting columns are filled. Keeping the
    key to ``permno`` lets the join reuse the panel's partitioning by security.
    """
    d = delistings.select(F.col("permno").alias("_d_permno"), "dlstdt", "dlstcd", "dlret", "dlretx")
    joined = stock.join(d, F.col("permno") == F.col("_d_permno"), "left").drop("_d_permno")
    hit = month_start("date") == month_start("dlstdt")
    return joined.withColumns({c: F.when(hit, F.col(c)) for c in ("dlstdt", "dlstcd", "dlret", "dlretx")})


def impute_delisting_return(dlret: Column, dlstcd: Column) -> Column:
    """Missing delisting return by code: -0.3 for partial-loss codes, else -1 for codes >= 200."""
    return (
        F.when(dlret.isNotNull(), dlret)
        .when(dlstcd.isin(*PARTIAL_LOSS_DELISTING_CODES), F.lit(PARTIAL_LOSS_RETURN))
        .when(dlstcd >= 200, F.lit(TOTAL_LOSS_RETURN))
    )


def apply_delisting_returns(df: DataFrame) -> DataFrame:
    """Impute missing ``dlret``/``dlretx`` from ``dlstcd``, then fill missing ``ret``/``retx``."""
    return df.withColumns({
        "dlret": impute_delisting_return(F.col("dlret"), F.col("dlstcd")),
        "dlretx": impute_delisting_return(F.col("dlretx"), F.col("dlstcd")),
    }).withColumns({
        "ret": F.coalesce(F.col("ret"), F.col("dlret")),
        "retx": F.coalesce(F.col("retx"), F.col("dlretx")),
    })


def apply_delisting_returns_additive(df: DataFrame) -> DataFrame:
    """Add the delisting return to ``ret``, a missing one counting as zero.

    A missing ``ret`` takes a non-zero delisting return; ``retx`` is not changed.
    """
    d = F.coalesce(F.col("dlret"), F.lit(0.0))
    return df.withColumns({
        "dlret_filled": d,
        "ret_adj": F.when(F.col("ret").isNotNull(), F.col("ret") + d).when(d != 0, d),
    })


def adjusted_shares_price_cap(shrout_in_shares: Column, prc: Column, cfacshr: Column, cfacpr: Column) -> dict[str, Column]:
    """Split-adjusted shares, absolute price over the price factor, and their product."""
    adj_shrout = shrout_in_shares * cfacshr
    adj_prc = safe_div(F.abs(prc), cfacpr)
    return {"adj_shrout": adj_shrout, "adj_prc": adj_prc, "market_cap": adj_prc * adj_shrout}


def with_adjusted_market_cap(df: DataFrame, shrout_in_thousands: bool = True) -> DataFrame:
    """Add ``adj_shrout``, ``adj_prc`` and ``market_cap``.

    With ``shrout_in_thousands`` the source ``shrout`` is scaled to shares first and
    the column is replaced by the scaled value.
    """
    if shrout_in_thousands:
        df = df.withColumn("shrout", F.col("shrout") * F.lit(1000.0))
    cols = adjusted_shares_price_cap(F.col("shrout"), F.col("prc"), F.col("cfacshr"), F.col("cfacpr"))
    return df.withColumns(cols)


def build_panel(stock: DataFrame, names: DataFrame, delistings: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Build the cleaned monthly panel from the raw stock, name and delisting tables.

    Order: date window -> distinct rows -> latest name spell (inner) -> share-code
    universe -> same-month delisting -> adjusted caps -> delisting-filled returns.
    The window filter reaches the Parquet scan as a pushed filter.
    """
    s = stock.where(within_warmup_range(F.col("date"), spec.start_date, spec.end_date)).drop("cusip")
    # Exact copies collapse first, with map-side combining, so even a key whose
    # copies fill a third of the file reaches the shuffle at most once per task.
    # One shuffle by security then serves the spell pick, the delisting join and
    # any later per-security window.
    s = distinct_rows(s).repartition("permno")
    named = attach_latest_name(s, names)
    named = named.where(F.col("shrcd").isin(*spec.share_codes))
    withd = attach_same_month_delisting(named, delistings)
    capped = with_adjusted_market_cap(withd)
    return apply_delisting_returns(capped).select(*PANEL_COLUMNS)


def previous_month_value(df: DataFrame, value: str, out: str, id_col: str = "permno", date_col: str = "date") -> DataFrame:
    """``value`` of the same id in the previous calendar month, NULL across a gap.

    Uses ``lag`` over the id's rows ordered by date and keeps it only when the
    previous row sits exactly one month number earlier.
    """
    w = Window.partitionBy(id_col).orderBy(date_col)
    m = F.year(date_col) * 12 + F.month(date_col)
    prev_m = F.lag(m, 1).over(w)
    return df.withColumn(out, F.when(prev_m == m - 1, F.lag(F.col(value), 1).over(w)))
