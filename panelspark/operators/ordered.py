"""Running totals within ordered groups, without putting a large group into one task.

A window ``sum(x) OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task. That is fine for securities (a few hundred months each) but not for
a dealer that reports a tenth of all trades, or for a whole-table quantile.

:func:`running_totals` range-partitions rows on (group, order), so a large group
spreads over many partitions in order. Each partition's per-group subtotal is
computed (a partial aggregate), turned into an offset by a window over the small
table of subtotals, and added to a window sum restricted to (partition, group). No
task holds more than one range partition. The partition id is made durable with a
reliable checkpoint, so recomputation after a lost executor can never reassign rows.

For every measure ``m`` the result has the inclusive running total ``_cum_m`` and
the group total ``_tot_m``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import checkpoint_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tasks_for(stored: DataFrame, rows: int = 50_000) -> int:
    """How many tasks a table needs if each is to get about ``rows`` rows; counting a stored table reads no column."""
    return max(1, -(-stored.count() // rows))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    tasks: int | None = None,
) -> DataFrame:
    """Add ``_cum_<m>`` (running total through the row) and ``_tot_<m>`` per group.

    ``order`` must be a total order within each group, otherwise rows tied on it
    get an arbitrary split of their running total. ``tasks`` is the number of ranges, by default Spark's.
    """
    by = list(by)
    order_cols = [_as_col(o) for o in order]
    base = df.withColumns({f"_m_{name}": _as_col(expr) for name, expr in measures.items()})
    return _running_by_range(base, by, order_cols, list(measures), tasks)


def _finish(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*[f"_m_{n}" for n in names])


def _running_by_range(base: DataFrame, by: list[str], order: list[Column], names: list[str], tasks: int | None) -> DataFrame:
    spark = base.sparkSession
    checkpoint_dir(spark)
    ranged = (
        base.repartitionByRange(*([tasks] if tasks else []), *[F.col(b).asc_nulls_last() for b in by], *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sub = ranged.groupBy("_pid", *by).agg(*[F.sum(f"_m_{n}").alias(f"_part_{n}") for n in names])
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(b).alias(f"_o_{b}") for b in by],
        *[F.coalesce(F.sum(f"_part_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_part_{n}").over(group).alias(f"_tot_{n}") for n in names],
    )
    cond = F.col("_pid") == F.col("_o_pid")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    joined = ranged.join(offsets, cond, "inner")
    if tasks:
        joined = joined.repartition(tasks, "_pid")
    within = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({f"_cum_{n}": F.col(f"_off_{n}") + F.sum(f"_m_{n}").over(within) for n in names})
    drop = ["_pid", "_o_pid", *[f"_o_{b}" for b in by], *[f"_off_{n}" for n in names]]
    return _finish(out.drop(*drop), names)


def next_known(df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their first non-NULL value at or after each row of its group.

    ``order`` has no ties within a group. As in :func:`running_totals`, a large group is
    spread over tasks by range; what a range doesn't hold comes from a small table with the first
    values of every later one.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*by, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    firsts = ranged.groupBy(*by, "_pid").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_f_{c}") for c in columns])
    later = Window.partitionBy(*by).orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    ahead = firsts.select(*by, "_pid", *[F.first(f"_f_{c}", ignorenulls=True).over(later).alias(f"_later_{c}") for c in columns])
    within = Window.partitionBy(*by, "_pid").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {c: F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_later_{c}")) for c in columns}
    return ranged.join(ahead, [*by, "_pid"]).select(*[known.get(c, F.col(c)).alias(c) for c in df.columns])
