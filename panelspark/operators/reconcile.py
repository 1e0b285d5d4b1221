"""Table reconciliation: key-overlap statistics, set difference and frequency tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_overlap_stats(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None) -> DataFrame:
    """Ten statistics on the *distinct* keys of two tables; NULL equals NULL.

    Both sides are reduced to distinct keys, tagged, unioned and grouped once by
    key (NULL forms a group), so the overlap needs no join. Ratios are NULL when
    the divisor is 0.
    """
    right_keys = list(right_keys or left_keys)
    names = [f"_k{i}" for i in range(len(left_keys))]
    l = left.select(*[F.col(k).alias(n) for k, n in zip(left_keys, names)]).distinct().withColumns(
        {"_l": F.lit(1), "_r": F.lit(0)})
    r = right.select(*[F.col(k).alias(n) for k, n in zip(right_keys, names)]).distinct().withColumns(
        {"_l": F.lit(0), "_r": F.lit(1)})
    per_key = l.unionByName(r).groupBy(*names).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    s = per_key.agg(
        F.count(F.lit(1)).alias("n_union"),
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).alias("n_intersection"),
        F.count_if(F.col("_l") == 1).alias("n_left"),
        F.count_if(F.col("_r") == 1).alias("n_right"),
    )
    return s.select(
        "n_union", "n_intersection",
        (F.col("n_union") - F.col("n_intersection")).alias("n_union_minus_intersection"),
        F.try_divide(F.col("n_intersection"), F.col("n_union")).alias("intersection_over_union"),
        "n_left", "n_right",
        (F.col("n_left") - F.col("n_intersection")).alias("n_left_minus_intersection"),
        (F.col("n_right") - F.col("n_intersection")).alias("n_right_minus_intersection"),
        F.try_divide(F.col("n_intersection"), F.col("n_left")).alias("intersection_over_left"),
        F.try_divide(F.col("n_intersection"), F.col("n_right")).alias("intersection_over_right"),
    )


def set_difference(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None,
                   id_col: str | None = None) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``; NULL equals NULL, left repeats survive.

    A left-anti join on null-safe equality of every compared column. Catalyst
    plans null-safe keys as an equi-join, so this is a hash or sort-merge join.
    ``id_col`` names a left column (for example a row number) carried into the
    output without being compared.
    """
    cols = [c for c in (columns or left.columns) if c != id_col]
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    keep = ([id_col] if id_col else []) + cols
    return left.select(*keep).join(r, cond, "left_anti")


def frequency_table(df: DataFrame, column: str, with_count: bool = True, with_cum_freq: bool = True) -> DataFrame:
    """Count, percent of rows and cumulative percent per value, most frequent first.

    NULL is a value of its own. Ties in the count are ordered by value ascending,
    NULL last. The running sum is a window over the small table of counts.
    ``with_count`` and ``with_cum_freq`` drop those columns when false.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    order = whole.orderBy(F.col("n").desc(), F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    freq = F.lit(100.0) * F.col("n") / F.sum("n").over(whole)
    out = counts.withColumn("freq", freq).withColumn("cum_freq", F.sum("freq").over(order))
    return out.select(column, *(["n"] if with_count else []), "freq", *(["cum_freq"] if with_cum_freq else []))


def duplicate_key_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys on more than one row, with the number of rows and of distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    ).where(F.col("n_rows") >= 2)


def interval_gaps(df: DataFrame, id_col: str, start_col: str, end_col: str) -> DataFrame:
    """Gaps and overlaps between consecutive validity intervals of each id.

    ``gap_days = next_start - end - 1``: 0 when contiguous (omitted), positive for
    a gap, negative for an overlap.
    """
    w = Window.partitionBy(id_col).orderBy(start_col)
    nxt = df.withColumn("_next", F.lead(start_col, 1).over(w))
    gap = (F.datediff(F.col("_next"), F.col(end_col)) - 1).cast("int")
    return nxt.where(F.col("_next").isNotNull()).select(
        id_col, start_col, end_col, F.col("_next").alias(f"next_{start_col}"), gap.alias("gap_days")
    ).where(F.col("gap_days") != 0)


def leave_one_out_sum(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Group total of ``value`` minus the row's own value; NULL when the own value is NULL.

    Groups are combinations of codes and calendar periods (NULL is a code of its own), whose
    number doesn't grow with the rows. Their totals are broadcast, so a large group never
    lands in one task.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total")).select(
        *[F.col(b).alias(f"_t_{b}") for b in by], "_total")
    cond = None
    for b in by:
        e = F.col(b).eqNullSafe(F.col(f"_t_{b}"))
        cond = e if cond is None else cond & e
    return df.join(F.broadcast(totals), cond, "left").withColumn(out, F.col("_total") - F.col(value)).drop(
        "_total", *[f"_t_{b}" for b in by])
