"""Remove word passages that an earlier document already has, along a De Bruijn graph.

Every window of ``WINDOW`` words is an edge from its first to its last ``WINDOW`` - 1
words. Windows whose anchor occurs once can't repeat and windows of stretches that
repeat as a whole are settled without the graph (:mod:`panelspark.llm.repeats`).
The rest become edges, of which those in two or more documents are kept. Joins with
the degrees of their nodes find the paths that never branch; each is one passage,
placed by its coordinates in the earliest document that has it. An occurrence is
accepted as one span if its coordinates run alongside those of the source without a
gap, and window by window otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, find_words
from panelspark.llm.repeats import STRETCHES, compare_stretches, stretches
from panelspark.llm.shared import Block, documents, on_workers, text_blocks
from panelspark.llm.suffix_dedup import cut_spans, kept_mask
from panelspark.session import free_shuffles, stored_step

#: Length in words of the passages that may occur in one document only.
WINDOW = 50
#: Length in words of the sub-windows that anchors are chosen from.
PART = 20

EDGES = "doc_id long, start int, edge long, tail long, head long"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word spans ``(doc_id, begin, end)`` covered by windows that a smaller ``doc_id`` has too.

    Words are runs of anything but space and 0x09-0x0D. ``docs`` has a unique ``doc_id``
    and a ``text``; null texts have no words. Spans of a document may overlap.
    """
    on_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    found = stored_step(compare_stretches(docs.mapInArrow(_stretches, STRETCHES), same_doc=False), "passages")
    free_shuffles(docs.sparkSession)
    whole = found.where("repeat").select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("n") + (WINDOW - 1)).alias("end")
    )
    unsettled = found.where(~F.col("repeat")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    edges = stored_step(docs.join(unsettled, "doc_id").mapInArrow(_edges, EDGES), "edges")
    free_shuffles(docs.sparkSession)
    return whole.unionByName(path_spans(edges))


def path_spans(edges: DataFrame) -> DataFrame:
    """Spans of ``edges`` that lie on passages of an earlier document.

    ``edges`` has one row per window: ``doc_id``, ``start``, ``edge`` and the nodes
    ``tail`` and ``head`` it leads from and to.
    """
    repeated = edges.groupBy("edge").agg(
        F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("_last"),
        F.first("tail").alias("tail"), F.first("head").alias("head"),
    ).where(F.col("source.doc_id") < F.col("_last"))
    ends = repeated.select(F.explode(F.array(
        F.struct(F.col("head").alias("node"), F.lit(1).alias("into"), F.lit(0).alias("out")),
        F.struct(F.col("tail").alias("node"), F.lit(0).alias("into"), F.lit(1).alias("out")),
    )).alias("_e")).select("_e.*")
    unbranched = ends.groupBy("node").agg(F.sum("into").alias("into"), F.sum("out").alias("out")).where(
        "into = 1 and out = 1"
    ).select(F.col("node").alias("tail"), F.lit(True).alias("goes_on"))
    along = Window.partitionBy("source_doc").orderBy("source_start")
    joined = repeated.join(unbranched, "tail", "left").select(
        "edge", "goes_on", F.col("source.doc_id").alias("source_doc"), F.col("source.start").alias("source_start")
    )
    continues = F.col("goes_on") & (F.lag("source_start").over(along) == F.col("source_start") - 1)
    paths = joined.withColumn(
        "_begins", F.when(~F.coalesce(continues, F.lit(False)), F.col("source_start"))
    ).withColumn("path", F.last("_begins", ignorenulls=True).over(along)).select(
        "edge", "source_doc", "source_start", "path"
    )
    copies = edges.select("edge", "doc_id", "start").join(paths, "edge").where(F.col("doc_id") > F.col("source_doc"))
    runs = copies.groupBy("doc_id", "source_doc", "path", (F.col("start") - F.col("source_start")).alias("_shift")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.collect_list("start").alias("starts")
    )
    alongside = F.size("starts") == F.col("last") - F.col("first") + 1
    spans = F.when(alongside, F.array(F.struct(F.col("first").alias("begin"), (F.col("last") + WINDOW).alias("end")))).otherwise(
        F.transform("starts", lambda s: F.struct(s.alias("begin"), (s + WINDOW).alias("end")))
    )
    return runs.select("doc_id", F.explode(spans).alias("_s")).select("doc_id", "_s.begin", "_s.end")


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of a block, and the number of words before each document."""
    starts, ends, before = find_words(block.data, block.offsets)
    return RollingHash(byte_values(block.data)).slices(starts, ends), before


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words, before = _word_hashes(block)
        yield stretches(block.ids, before, RollingHash(words), WINDOW, PART, same_doc=False)


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words, before = _word_hashes(block)
        rolling = RollingHash(words)
        lists = block.rows.column("parts")
        flat = lists.flatten()
        start, n = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "n"))
        doc = np.repeat(np.arange(len(block.ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
        row = np.repeat(np.arange(len(n)), n)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = before[doc[row]] + place
        columns = [rolling.slices(at, at + WINDOW), rolling.slices(at, at + WINDOW - 1), rolling.slices(at + 1, at + WINDOW)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[doc[row]], pa.int64()), pa.array(place, pa.int32()), *[pa.array(c.view(np.int64)) for c in columns]],
            names=["doc_id", "start", "edge", "tail", "head"],
        )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        starts, ends, before = find_words(block.data, block.offsets)
        cuts = block.rows.column("cuts").to_pylist()
        rows = []
        for i, doc in enumerate(block.ids.tolist()):
            first, last = before[i], before[i + 1]
            keep, _ = kept_mask(last - first, cuts[i])
            left = _joined(block.data, starts[first:last][keep], ends[first:last][keep])
            rows.append((doc, last - first, last - first - np.count_nonzero(keep), hashlib.sha256(left).hexdigest()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words of a text joined by one space."""
    if not len(starts):
        return b""
    size = ends - starts + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at = np.minimum(np.repeat(starts, size) + place, len(data) - 1)
    return np.where(place == np.repeat(size, size) - 1, 0x20, data[at]).astype(np.uint8).tobytes()[:-1]


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words repeat passages of earlier documents, and the digest of the rest."""
    docs = documents(spark, data_dir)
    return cut_spans(docs, repeated_passages(docs)).mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
