"""Market indices rebuilt from the panel, and their comparison with published series.

All index aggregates are keyed by date (plus optional grouping columns such as
the exchange). Aggregating by date uses partial aggregation, so each task ships
one small row per date; the only per-security work is the previous-month cap,
a window partitioned by security.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import month_start
from panelspark.functions.numeric import pearson
from panelspark.operators.panel import previous_month_value

INDEX_RETURN_SERIES = ("vwretd", "vwretx", "ewretd", "ewretx")


def _drop_first_date(df: DataFrame) -> DataFrame:
    """Drop rows of the earliest date of a per-date aggregate.

    Every input date appears in the aggregate, so its minimum is the input's
    earliest date; the window runs over the small aggregated table only.
    """
    first = F.min("date").over(Window.partitionBy())
    return df.withColumn("_first", first).where(F.col("date") > F.col("_first")).drop("_first")


def equal_weighted_index(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date (and group): mean ``ret``, mean ``retx`` and the row count.

    Means skip NULL returns; the count includes rows with NULL returns. The first
    date is kept.
    """
    return panel.groupBy(*by, "date").agg(
        F.avg("ret").alias("ewretd"),
        F.avg("retx").alias("ewretx"),
        F.count(F.lit(1)).alias("totcnt"),
    )


def with_lagged_cap(panel: DataFrame, cap_expr=None, id_col: str = "permno") -> DataFrame:
    """Add ``cap`` (default ``shrout * altprc``, signed) and ``lag_cap``.

    ``lag_cap`` is the cap of the same security in the previous calendar month,
    NULL when the security has no row there.
    """
    cap = cap_expr if cap_expr is not None else F.col("shrout") * F.col("altprc")
    return previous_month_value(panel.withColumn("cap", cap), "cap", "lag_cap", id_col=id_col)


def value_weighted_return(column: str) -> Column:
    """Aggregate of a return column, weighted by ``lag_cap`` where both are known."""
    weight = F.when(F.col(column).isNotNull(), F.col("lag_cap"))
    return F.try_divide(F.sum(weight * F.col(column)), F.sum(weight))


def value_weighted_index(panel: DataFrame, by: Sequence[str] = (), cap_expr=None, drop_first: bool = True) -> DataFrame:
    """Per date (and group): returns weighted by the previous month's cap, and total cap.

    ``vwretd = sum(lag_cap * ret) / sum(lag_cap)`` over rows where both are
    non-NULL, likewise ``vwretx`` over its own rows; NULL when no row qualifies or
    the weight total is 0. ``totval`` is the current cap total. The panel's first
    date has no lag and is dropped.
    """
    lagged = with_lagged_cap(panel, cap_expr)
    out = lagged.groupBy(*by, "date").agg(
        value_weighted_return("ret").alias("vwretd"), value_weighted_return("retx").alias("vwretx"), F.sum("cap").alias("totval")
    )
    return _drop_first_date(out) if drop_first else out


def market_indices_by_group(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Equal- and value-weighted indices per group and date in one aggregate.

    The lagged cap is taken per security over the whole panel, whatever group the
    security was in the month before; each row counts in its current group.
    """
    lagged = with_lagged_cap(panel)
    out = lagged.groupBy(*by, "date").agg(
        value_weighted_return("ret").alias("vwretd"), value_weighted_return("retx").alias("vwretx"), F.sum("cap").alias("totval"),
        F.avg("ret").alias("ewretd"), F.avg("retx").alias("ewretx"), F.count(F.lit(1)).alias("totcnt"),
    )
    return _drop_first_date(out)


def compare_with_published(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Published series beside the rebuilt ones, matched by calendar month.

    ``rebuilt`` has both indices, as from :func:`market_indices_by_group`. Only months
    present in both inputs are kept; rebuilt columns get the
    suffix ``_manual``; ``date`` is the published date.
    """
    pub = published.select(
        F.col("caldt").alias("date"), *INDEX_RETURN_SERIES, "totval", "totcnt",
        month_start("caldt").alias("_m"),
    )
    manual = ("vwretd", "vwretx", "totval", "ewretd", "ewretx", "totcnt")
    own = rebuilt.select(month_start("date").alias("_m"), *[F.col(c).alias(f"{c}_manual") for c in manual])
    return pub.join(own, "_m", "inner").select(
        "date", *INDEX_RETURN_SERIES, "totval", "totcnt",
        "vwretd_manual", "vwretx_manual", "totval_manual", "ewretd_manual", "ewretx_manual", "totcnt_manual",
    )


def tracking_report(comparison: DataFrame, years: float, series: Sequence[str] = INDEX_RETURN_SERIES) -> DataFrame:
    """Tracking statistics of each rebuilt series against the published one.

    The comparison has one row per month, so the running products use a window
    over that small table only.
    """
    order = Window.partitionBy().orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = comparison
    for s in series:
        for col in (s, f"{s}_manual"):
            r = F.col(col)
            cum = cum.withColumn(f"_P_{col}", F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(order)))
    count_gap = F.max(F.try_divide(F.abs(F.col("totcnt") - F.col("totcnt_manual")), F.col("totcnt_manual")))
    rows = []
    for s in series:
        pub, man = F.col(s), F.col(f"{s}_manual")
        both = pub.isNotNull() & man.isNotNull()
        err = F.when(both, F.abs(pub - man))
        rows.append(F.struct(
            F.lit(s).alias("series"),
            F.count(err).alias("n_months"),
            F.avg(err).alias("mean_abs_error"),
            F.max(err).alias("max_abs_error"),
            F.try_divide(F.count_if(F.coalesce(pub * man > 0, F.lit(False))), F.count(F.lit(1))).alias("sign_agreement"),
            pearson(pub, man).alias("correlation"),
            (F.max(F.abs(F.col(f"_P_{s}") - F.col(f"_P_{s}_manual"))) / F.lit(years)).alias("max_cum_gap_per_year"),
            count_gap.alias("max_count_gap"),
        ))
    return cum.agg(F.array(*rows).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")
