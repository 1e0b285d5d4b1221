"""Order of a table's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same table with ``columns`` first, the rest in their order."""
    front = list(columns)
    return df.select(*front, *[c for c in df.columns if c not in front])
