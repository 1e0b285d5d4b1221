"""Table writers.

Jobs replace their output with ``mode('overwrite')`` and compute it
deterministically, so a rerun after a stop rewrites exactly the same table: no
partial output survives a completed run and nothing is appended twice. Spark's
commit protocol stages task files and only publishes them at job commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``, optionally partitioned.

    For a partitioned table the rows are first range-partitioned on the partition
    columns (then ``cluster_by``), so each task writes a contiguous run of
    partition folders instead of one file per folder per task, and a large
    folder is still split over several tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a table written by :func:`write_table`, in the given column order."""
    return spark.read.parquet(path).select(*columns)
