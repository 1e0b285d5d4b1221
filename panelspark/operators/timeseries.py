"""Time-series operators on long panels: lags, compounding, level returns, grids.

Per-security windows are partitioned by the security id. A security has at most
one row per month, so each window task holds a bounded number of rows whatever
the size of the table. Windows without a partition key are only applied after
the data has been reduced to one row per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import calendar as cal

#: Period numbering and labels for calendar lags and grids: a number that steps by
#: one from period to period, and the label date of a period number.
PERIODS = {
    "month": (
        lambda d: F.year(d) * 12 + F.month(d),
        lambda n: F.last_day(F.make_date(F.floor((n - 1) / 12).cast("int"), ((n - 1) % 12 + 1).cast("int"), F.lit(1))),
    ),
    "quarter": (
        lambda d: F.year(d) * 4 + F.quarter(d),
        lambda n: F.last_day(F.make_date(F.floor((n - 1) / 4).cast("int"), (((n - 1) % 4) * 3 + 3).cast("int"), F.lit(1))),
    ),
    "year": (
        lambda d: F.year(d),
        lambda n: F.make_date(n.cast("int"), F.lit(12), F.lit(31)),
    ),
}


def row_lag(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str], order_col: str, lags: int = 1, prefix: str = "L") -> DataFrame:
    """Value of the previous ``lags`` rows of the same id, blind to calendar gaps.

    Output columns are ``{prefix}{lags}_{col}``; a negative ``lags`` leads.
    """
    w = Window.partitionBy(*id_cols).orderBy(order_col)
    fn = F.lag if lags >= 0 else F.lead
    return df.withColumns({f"{prefix}{lags}_{c}": fn(F.col(c), abs(lags)).over(w) for c in columns})


def calendar_lag(
    df: DataFrame,
    column: str,
    id_col: str,
    date_col: str = "date",
    lags: int = 1,
    prefix: str = "L",
    freq: str = "month",
    add_rows: bool = True,
) -> DataFrame:
    """Calendar lag: the value ``lags`` periods earlier, NULL across a gap.

    With ``add_rows`` a row is added at period p + lags for every row at p with no
    row there, as long as p + lags stays within the table's global period range;
    added rows carry the period label as date and a NULL value. Rows whose value
    and lag are both NULL are dropped. Observed rows keep their own date.
    Input must have at most one row per (id, period).
    """
    if lags < 1:
        raise ValueError("calendar lag needs lags >= 1; use row_lag for leads")
    number, label = PERIODS[freq]
    lag_name = f"{prefix}{lags}_{column}"
    p = df.select(id_col, date_col, column).withColumn("_p", number(F.col(date_col)))
    w = Window.partitionBy(id_col).orderBy("_p")
    back = w.rangeBetween(-lags, -lags)
    ahead = w.rangeBetween(lags, lags)
    observed = p.withColumns({
        lag_name: F.first(F.col(column)).over(back),
        "_has_ahead": F.count(F.lit(1)).over(ahead) > 0,
    })
    out = observed.select(id_col, date_col, column, lag_name)
    if add_rows:
        last_period = p.agg(F.max("_p")).scalar()
        added = observed.where(~F.col("_has_ahead") & (F.col("_p") + lags <= last_period)).select(
            id_col,
            label(F.col("_p") + lags).alias(date_col),
            F.lit(None).cast(df.schema[column].dataType).alias(column),
            F.col(column).alias(lag_name),
        )
        out = out.unionByName(added)
    return out.where(F.col(column).isNotNull() | F.col(lag_name).isNotNull())


def compound(df: DataFrame, ret: str, id_cols: Sequence[str], order_col: str, out: str = "growth") -> DataFrame:
    """Running product of (1 + ret) per id; NULL where ``ret`` is NULL.

    NULL returns are skipped by later rows; zero and negative factors multiply as
    they are; -0.0 is written as 0.0.
    """
    w = (Window.partitionBy(*id_cols) if id_cols else Window.partitionBy()).orderBy(order_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(ret)
    return df.withColumn(out, F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(running) + F.lit(0.0)))


def level_returns(df: DataFrame, level: str, order_col: str, out: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """level / previous level - 1, after carrying the last non-NULL level forward.

    NULL on the first row and NULL instead of infinity when the previous level is 0.
    """
    w = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()).orderBy(order_col)
    filled = F.last(F.col(level), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tmp = f"_ff_{level}"
    return df.withColumn(tmp, filled).withColumn(
        out, F.try_divide(F.col(tmp), F.lag(F.col(tmp), 1).over(w)) - F.lit(1.0)
    ).drop(tmp)


def monthly_grid_fill(df: DataFrame, id_col: str = "permno", date_col: str = "date", value_cols: Sequence[str] = ("ret",)) -> DataFrame:
    """One row per id and calendar month from its first to its last month.

    ``month`` is the first day of the month; observed months carry their date and
    values with ``present`` true, missing months carry NULLs and ``present`` false.
    Built as a union of observed rows and generated grid rows reduced by one
    aggregate on (id, month), so no join is needed.
    """
    obs = df.select(id_col, date_col, *value_cols).dropDuplicates().withColumn("month", F.trunc(date_col, "month"))
    bounds = obs.groupBy(id_col).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    grid = bounds.select(
        id_col, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select(id_col, "month", F.lit(None).cast("date").alias(date_col), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in value_cols])
    both = obs.select(id_col, "month", date_col, *value_cols).unionByName(grid)
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(date_col))
    return both.groupBy(id_col, "month").agg(
        F.max(date_col).alias(date_col), latest.alias("_v")
    ).select(id_col, "month", date_col, *[F.col(f"_v.{c}").alias(c) for c in value_cols],
             F.col(date_col).isNotNull().alias("present"))


def resample_last(
    df: DataFrame,
    id_cols: Sequence[str],
    ts_col: str,
    value_cols: Sequence[str],
    period_start,
    step: str,
    label=None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Last non-NULL value of each column per id and period, empty periods kept.

    ``period_start`` maps the timestamp column to the period's first day and
    ``step`` is the SQL interval between periods (for example ``'3 MONTHS'``).
    Each value column is chosen on its own: the value with the greatest
    (timestamp, *tiebreak) among its non-NULL values. The grid runs per id from its
    first to its last period. ``label`` maps the period start to the output label;
    the output column ``period`` holds it.
    """
    order = F.struct(F.col(ts_col), *[F.col(t) for t in tiebreak])
    obs = df.withColumn("_ps", period_start(F.col(ts_col)))
    per = obs.groupBy(*id_cols, "_ps").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in value_cols]
    )
    bounds = per.groupBy(*id_cols).agg(F.min("_ps").alias("_lo"), F.max("_ps").alias("_hi"))
    grid = bounds.select(*id_cols, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias("_ps"))
    grid = grid.select(*id_cols, "_ps", *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in value_cols])
    merged = per.unionByName(grid).groupBy(*id_cols, "_ps").agg(*[F.max(c).alias(c) for c in value_cols])
    lab = label(F.col("_ps")) if label else F.col("_ps")
    return merged.select(*id_cols, lab.alias("period"), *value_cols)


def _freq_grid(freq: str):
    grids = {
        "D": (lambda c: c.cast("date"), "1 DAY", None),
        "W": (lambda c: F.date_sub(cal.week_end_sunday(c), 6), "7 DAYS", lambda s: F.date_add(s, 6)),
        "MS": (cal.month_start, "1 MONTH", None),
        "ME": (cal.month_start, "1 MONTH", cal.month_end),
        "QS": (cal.quarter_start, "3 MONTHS", None),
        "QE": (cal.quarter_start, "3 MONTHS", cal.quarter_end),
        "YS": (cal.year_start, "1 YEAR", None),
        "YE": (cal.year_start, "1 YEAR", cal.year_end),
    }
    if freq not in grids:
        raise ValueError(f"unsupported resampling frequency {freq!r}; expected one of {', '.join(grids)}")
    return grids[freq]


def resample_last_freq(df: DataFrame, id_cols: Sequence[str], ts_col: str, value_cols: Sequence[str], freq: str,
                       tiebreak: Sequence[str] = ()) -> DataFrame:
    """:func:`resample_last` for a frequency alias.

    ``D`` days, ``W`` weeks ending Sunday (labelled by the Sunday), ``MS``/``ME``
    months, ``QS``/``QE`` quarters and ``YS``/``YE`` years, labelled by the first
    or last day of the period.
    """
    start, step, label = _freq_grid(freq)
    return resample_last(df, id_cols, ts_col, value_cols, start, step, label, tiebreak)


def trailing_mean(value: Column | str, window_rows: int, min_periods: int | None, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Mean over this and the previous ``window_rows - 1`` rows of the same partition.

    NULL unless at least ``min_periods`` (default ``window_rows``) values are non-NULL.
    """
    m = window_rows if min_periods is None else min_periods
    w = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()).orderBy(*order_by)
    frame = w.rowsBetween(1 - window_rows, Window.currentRow)
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(v).over(frame) >= m, F.avg(v).over(frame))


def first_over(value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Value on the first row of the partition in ``order_by`` order."""
    w = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()).orderBy(*order_by)
    v = F.col(value) if isinstance(value, str) else value
    return F.first(v).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


__all__ = [
    "PERIODS", "row_lag", "calendar_lag", "compound", "level_returns", "monthly_grid_fill",
    "resample_last", "resample_last_freq", "trailing_mean", "first_over",
]
