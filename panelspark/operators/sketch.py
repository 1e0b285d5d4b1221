"""Mergeable weighted rank summaries for approximate weighted quantiles.

Each task summarises its rows per group, a bounded number at a time: rows sorted by value, running
weight C_i, total T. For j = 1..K it keeps the first row whose C_i reaches
j * T / K, carrying the weight of every row since the previous kept row (its
"mass"). Every carried row has a value no larger than the kept row's, so the
summary never overstates the weight at or below any value, and it understates it
by less than T / K (the rows of one bucket before its crossing row). All summaries
are then unioned per group: the understatement adds up to less than
sum(T) / K = W / K, a share of 1 / K of the group's weight, however the rows
were spread.

Rows of a group are brought together first, a large group in several tasks, as a task can
only shorten a group that it holds many rows of. What is ordered afterwards are the
summaries (at most K + 1 points of a group in ``CHUNK_ROWS`` rows). All groups of a chunk are
summarised at once with NumPy, so many small groups cost no more than a few large ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


#: Rows that are summarised together, and the most that a task holds.
CHUNK_ROWS = 500_000


def weighted_rank_summary(df: DataFrame, value: str, weight: str, by: Sequence[str], rank_error: float,
                          chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Summaries ``(*by, value, mass, n)`` with weight-rank error below ``rank_error``.

    Rows with a NULL value or a non-positive weight are ignored. Summing ``mass``
    per group gives the exact total weight, and summing ``n`` the number of rows.
    """
    by = list(by)
    k = int(math.ceil(1.0 / rank_error))
    out_schema = StructType(
        [df.schema[b] for b in by] + [StructField(value, DoubleType()), StructField("mass", DoubleType()), StructField("n", LongType())]
    )

    # Defined inside so that the task function ships by value and workers need
    # only NumPy and pandas, not this package.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames, rows = [], 0
        for batch in batches:
            used = batch[batch[value].notna() & (batch[weight] > 0)]
            if rows and rows + len(used) > chunk_rows:
                yield summary(pd.concat(frames, ignore_index=True))
                frames, rows = [], 0
            if len(used):
                frames.append(used)
                rows += len(used)
        if frames:
            yield summary(pd.concat(frames, ignore_index=True))

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf.groupby(by, dropna=False, sort=False).ngroup().to_numpy() if by else np.zeros(len(pdf), np.int64)
        order = np.lexsort((pdf[weight].to_numpy(), pdf[value].to_numpy(), group))
        pdf, group = pdf.iloc[order], group[order]
        running = pdf[weight].groupby(group).cumsum().to_numpy()
        last = np.append(group[1:] != group[:-1], True)
        first = np.append(True, last[:-1])
        total = running[last][group]
        # how many of the thresholds j * T / K a row's running weight has reached, despite rounding
        reached = np.floor(running / total * k)
        reached += total * (reached + 1) / k <= running
        reached -= total * reached / k > running
        kept = np.flatnonzero(last | (reached > np.where(first, 0, np.append(0, reached[:-1]))))
        begins = np.append(True, group[kept][1:] != group[kept][:-1])
        before = np.where(begins, 0.0, np.append(0.0, running[kept][:-1]))
        out = pdf.iloc[kept][[*by, value]]
        return out.assign(mass=running[kept] - before, n=np.diff(kept, prepend=-1))

    rows = df.select(*by, F.col(value).cast("double").alias(value), F.col(weight).cast("double").alias(weight))
    return (rows.hint("rebalance", *by) if by else rows).mapInPandas(summarise, out_schema)
