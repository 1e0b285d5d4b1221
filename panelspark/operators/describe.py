"""Descriptive statistics: summary of numeric columns and correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import pearson
from panelspark.operators.weighted import exact_percentiles


def describe_columns(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate. Quartiles are exact: the columns are
    unpivoted to (column_name, value) and ranked with skew-safe running counts,
    never collected into one task.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_r")
    ).select("_r.*")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    pct = exact_percentiles(long, "value", qs, ["column_name"])
    wide = pct.groupBy("column_name").pivot("q", [float(q) for q in qs]).agg(F.first("quantile"))
    names = {float(q): f"p{int(round(q * 100))}" for q in qs}
    wide = wide.select("column_name", *[F.col(f"`{k}`").alias(v) for k, v in names.items()])
    return moments.join(wide, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min",
        *names.values(), "max",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, pairwise-complete.

    One aggregate computes every pair; the diagonal is exactly 1 for a column
    with at least two distinct values. NULL when a side is constant or fewer than
    two complete rows remain.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                sxx = F.regr_sxx(F.col(a), F.col(a))
                aggs.append(F.when(sxx > 0, F.lit(1.0)).alias(f"{a}|{b}"))
            else:
                aggs.append(pearson(a, b).alias(f"{a}|{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            key = f"{a}|{b}" if cols.index(a) <= cols.index(b) else f"{b}|{a}"
            pairs.append(F.struct(F.lit(a).alias("series_a"), F.lit(b).alias("series_b"), F.col(f"`{key}`").alias("correlation")))
    return wide.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.*")
