"""Groups of identifiers that rows of a table connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import checkpoint_dir


def connected_groups(pairs: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id of its group, for every id in ``pairs`` (``a``, ``b``).

    Every id takes the smallest label among its neighbours, then the label of that label,
    which halves the way left on long chains, until no label changes. A pair
    of an id with itself makes a group of one. Labels are checkpointed after each round.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("_least")).select(
        "id", F.least("id", "_least").alias("group_id")).checkpoint()
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group_id").alias("_near"))
        lower = labels.join(near, "id").select("id", F.col("group_id").alias("_before"), F.least("group_id", "_near").alias("_label"))
        beyond = labels.select(F.col("id").alias("_label"), F.col("group_id").alias("_next"))
        moved = lower.join(beyond, "_label").select("id", "_before", F.least("_label", "_next").alias("group_id")).checkpoint()
        labels = moved.select("id", "group_id")
        if moved.where("group_id != _before").isEmpty():
            return labels
