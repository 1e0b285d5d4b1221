"""Number or sum up the rows of large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices that every group is dealt into. The table of their totals has this many rows per group at most.
SLICES = 1024


def with_offsets(rows: DataFrame, group: str, key: str, size: str, out: str, slices: Column | None = None) -> DataFrame:
    """Add ``out``, the sum of ``size`` over the rows of the same ``group`` that come before.

    Rows come in the order of their slice, a hash of ``key``, and then of ``key``, which
    should be unique. Each slice is summed by one task, and the totals of earlier slices are
    added; they are broadcast, as there are ``SLICES`` per group at most. Groups are expected
    to be few, such as shards or queues; where they may be many, ``slices`` gives small groups
    fewer slices.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(key, F.lit("slice")), F.lit(SLICES) if slices is None else slices))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(group, "_slice").agg(F.sum(size).alias("_total")).select(
        group, "_slice", F.coalesce(F.sum("_total").over(earlier(Window.partitionBy(group).orderBy("_slice"))), F.lit(0)).alias("_base")
    )
    inside = F.coalesce(F.sum(size).over(earlier(Window.partitionBy(group, "_slice").orderBy(key))), F.lit(0))
    return sliced.withColumn("_inside", inside).join(F.broadcast(totals), [group, "_slice"]).withColumn(
        out, (F.col("_base") + F.col("_inside")).cast("long")
    ).drop("_slice", "_inside", "_base")
