"""Where do sequences of a given length occur more than once?

Comparing every window of 100 bytes or 50 words with every other would move many
times the text. Every window is therefore filed under an *anchor*, the smallest hash
among its shorter sub-windows. Equal windows have equal anchors, so only windows
whose anchor occurs repeatedly need a closer look. Neighbouring windows mostly share
an anchor occurrence; such a run of windows is one row, a *stretch*:

``anchor``, ``body`` (hash of the whole stretch), ``doc_id``, ``start``, ``n`` windows.

Most repeats are settled by whole stretches: a stretch whose body occurred earlier is
a repeat throughout. Only anchors that head different bodies, at the edges of copied
passages, have to be compared window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, mix, sliding_min

STRETCHES = "anchor long, body long, doc_id long, start int, n int"
_PLACE = np.uint64((1 << 30) - 1)


def stretches(
    ids: np.ndarray, offsets: np.ndarray, rolling: RollingHash, size: int, part: int, same_doc: bool
) -> pa.RecordBatch:
    """The stretches of a block of documents, each body once per block.

    ``offsets`` delimit the documents in the hashed sequence; ``part`` is the length
    of the sub-windows that anchors are chosen from. Of a body that the block holds
    several times, the first stays as it is and the others come back with ``body``
    null: they are known repeats and need no partner, so that thousands of copies
    don't meet in one task. ``same_doc`` tells whether a repeat may lie in the
    document of its original.
    """
    hashes = rolling.windows(part)
    span = size - part + 1
    length = len(rolling._sum) - 1
    if length < size:
        return _stretch_rows(*[np.zeros(0, np.int64)] * 5, np.zeros(0, bool))
    order = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_min(order, span) & _PLACE).astype(np.int64)
    doc = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + size <= offsets[doc + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new & inside)
    edge = np.flatnonzero(np.append(new | ~inside, True))
    n = edge[np.searchsorted(edge, start, "right")] - start
    anchor = hashes[place[start]]
    body = rolling.slices(start, start + n + size - 1)
    rank = np.lexsort((start, ids[doc[start]], body, anchor))
    fresh = np.ones(len(start), bool)
    fresh[1:] = (anchor[rank[1:]] != anchor[rank[:-1]]) | (body[rank[1:]] != body[rank[:-1]])
    original = rank[np.maximum.accumulate(np.where(fresh, np.arange(len(rank)), 0))]
    again = np.zeros(len(start), bool)
    again[rank] = ~fresh if same_doc else ids[doc[start[rank]]] > ids[doc[start[original]]]
    own = mix(ids[doc[start]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
    anchor = np.where(again, own, anchor)
    return _stretch_rows(anchor.view(np.int64), body.view(np.int64), ids[doc[start]], start - offsets[doc[start]], n, again)


def _stretch_rows(anchor, body, ids, start, n, again) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor, pa.int64()), pa.array(body, pa.int64(), mask=again), pa.array(ids, pa.int64()),
         pa.array(start, pa.int32()), pa.array(n, pa.int32())],
        names=["anchor", "body", "doc_id", "start", "n"],
    )


def compare_stretches(rows: DataFrame, same_doc: bool) -> DataFrame:
    """Stretches that repeat an earlier one or may do so in part.

    ``repeat`` is true if the whole stretch also starts earlier: in a smaller
    ``doc_id`` or, with ``same_doc``, further up in the same document. Where it is
    false, the anchor heads several such stretches (``rivals`` counts them) and the
    windows of this one have yet to be compared with theirs. One sort per anchor
    serves all of it.
    """
    anchor = Window.partitionBy("anchor")
    if same_doc:
        earlier = F.lag("body").over(anchor.orderBy("body", "doc_id", "start")) == F.col("body")
    else:
        first = F.first("doc_id").over(Window.partitionBy("anchor", "body").orderBy("doc_id", "start"))
        earlier = first < F.col("doc_id")
    marked = rows.withColumn("repeat", F.col("body").isNull() | F.coalesce(earlier, F.lit(False)))
    counted = marked.withColumn("rivals", F.sum((~F.col("repeat")).cast("int")).over(anchor))
    return counted.where(F.col("repeat") | (F.col("rivals") > 1)).drop("body")


def merge_windows(start: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching windows of one document: document, begin and end of each run."""
    if not len(start):
        return ids, start, start
    order = np.lexsort((start, ids))
    ids, start = ids[order], start[order]
    new = np.ones(len(start), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + size)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(start)) - 1
    return ids[head], start[head], start[tail] + size
