"""Remove byte strings that occurred before, by sorting suffixes.

A string of ``WINDOW`` bytes that also starts earlier in the corpus is a repeat, and
every byte it covers goes. Repeats lie next to each other when suffixes are sorted:

1. Stretches of the text whose anchors occur once can't repeat and are left out
   (:mod:`panelspark.llm.repeats`); stretches that repeat as a whole need no sorting.
2. Each task sorts the suffixes of the remaining stretches, cut to ``WINDOW`` bytes,
   into a run. Runs are *front-coded*: a suffix stores how many leading 8-byte words
   it shares with the one before, and only the words after those.
3. Runs are exchanged by key range and merged by loser trees. The tree keeps for
   each waiting suffix the number of words it shares with the last one put out. The
   longer of two shared prefixes decides a match without looking at the text, and equal ones
   are compared from the first word not yet known. Many key ranges are merged side
   by side, each with its own tree, one NumPy operation moving all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, mix
from panelspark.llm.repeats import STRETCHES, compare_stretches, merge_windows, stretches
from panelspark.llm.shared import documents, on_workers, text_blocks
from panelspark.session import drop_steps, free_shuffles, stored_step

#: Length in bytes of the strings that may occur only once.
WINDOW = 100
#: Length of the sub-strings that anchors are chosen from.
PART = 40
#: Words of a sort key: one for the anchor, the others for the suffix.
KEY_WORDS = 1 + -(-WINDOW // 8)
#: Suffixes sorted at once by a task.
RUN_ROWS = 1 << 18
#: Stretches under one anchor beyond which its suffixes are spread over more keys.
SPREAD = 4096
#: Key ranges per shuffle partition; a task merges one range at a time.
FINER = 6
#: Suffixes per tree, roughly.
LANE_ROWS = 64

#: Shares of the anchors, documents and key ranges that are exchanged one after the other.
SLICES = 3

#: Suffixes that start close to each other hold the same text, which this finds in a run.
_CODEC = pa.Codec("zstd", compression_level=1)

RUNS = "part int, shared binary, tails binary, docs binary, starts binary"
SPANS = "doc_id long, begin int, end int"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans ``(doc_id, begin, end)`` covered by strings that start earlier.

    ``docs`` has a unique ``doc_id`` and a ``text``; null texts count as empty. Spans of
    a document may touch or overlap each other. Texts shorter than ``WINDOW`` have none.
    """
    spark = docs.sparkSession
    on_workers(spark)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    # An anchor, a document or a key range lies in one slice, so slices find what one exchange of everything would.
    found = _in_slices("stretches", lambda i: compare_stretches(docs.mapInArrow(_stretches_of(i), STRETCHES), same_doc=True).withColumn(
        "anchor", F.when(~F.col("repeat"), F.col("anchor"))))
    stretch = reduce(DataFrame.unionByName, found)
    whole = stretch.where("repeat").select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("n") + (WINDOW - 1)).alias("end")
    )
    parts = FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sorted_runs(i: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)) == i
        unsettled = stretch.where(~F.col("repeat") & mine).groupBy("doc_id").agg(
            F.collect_list(F.struct("anchor", "start", "n", "rivals")).alias("parts"))
        return docs.where(mine).join(unsettled, "doc_id").mapInArrow(lambda batches: _sorted_runs(batches, parts), RUNS)

    runs = _in_slices("runs", sorted_runs)
    every_run = reduce(DataFrame.unionByName, runs)
    merged = _in_slices("merged", lambda i: every_run.where(F.col("part") % SLICES == i).groupBy("part").applyInArrow(_merge_part, SPANS))
    drop_steps(*runs)
    spans = stored_step(reduce(DataFrame.unionByName, [whole, *merged]), "spans")
    drop_steps(*found, *merged)
    return spans


def _in_slices(name: str, part: Callable[[int], DataFrame]) -> list[DataFrame]:
    """Store every slice, and free the disk that its exchange took before the next one begins."""
    steps = []
    for i in range(SLICES):
        steps.append(stored_step(part(i), name))
        free_shuffles(steps[-1].sparkSession)
    return steps


def _stretches_of(part: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches whose anchors belong to slice ``part``."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _stretches(batches):
            yield rows.filter(pa.array(rows.column("anchor").to_numpy() % SLICES == part))

    return found


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        yield stretches(block.ids, block.offsets, RollingHash(byte_values(block.data)), WINDOW, PART, same_doc=True)


def _sorted_runs(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Cut the unsettled stretches into suffixes and put out sorted runs, split by key range."""
    keys, docs, starts, rows = [], [], [], 0
    for block in text_blocks(batches):
        for key, doc, start in _suffixes(block):
            keys.append(key)
            docs.append(doc)
            starts.append(start)
            rows += len(doc)
            if rows >= RUN_ROWS:
                yield _encode_run(np.concatenate(keys), np.concatenate(docs), np.concatenate(starts), parts)
                keys, docs, starts, rows = [], [], [], 0
    if rows:
        yield _encode_run(np.concatenate(keys), np.concatenate(docs), np.concatenate(starts), parts)


def _suffixes(block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort keys, documents and starts of the suffixes that a block's stretches ask for."""
    lists = block.rows.column("parts")
    part = lists.flatten()
    field = {name: part.field(name).to_numpy(zero_copy_only=False) for name in ("anchor", "start", "n", "rivals")}
    doc = np.repeat(np.arange(len(block.ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
    ends = np.cumsum(field["n"])
    first = 0
    while first < len(ends):
        base = ends[first] - field["n"][first]
        last = max(int(np.searchsorted(ends, base + RUN_ROWS, "right")), first + 1)
        n = field["n"][first:last]
        row = np.repeat(np.arange(first, last), n)
        start = field["start"][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        text = np.lib.stride_tricks.sliding_window_view(block.data, WINDOW)[block.offsets[doc[row]] + start]
        key = np.zeros((len(row), KEY_WORDS * 8), np.uint8)
        key[:, 8:8 + WINDOW] = text
        words = key.view(np.uint64)
        salt = (mix(words[:, 1] * np.uint64(3) + words[:, 6]) ^ words[:, -2]) % (1 + field["rivals"][row] // SPREAD).astype(np.uint64)
        words[:, 0] = mix(field["anchor"][row].view(np.uint64) + salt).byteswap()
        yield key, block.ids[doc[row]], start
        first = last


def _repeats(group: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group of equal suffixes its earliest row, and the rows that are not."""
    order = np.lexsort((starts, docs, group))
    head = np.ones(len(order), bool)
    head[1:] = group[order[1:]] != group[order[:-1]]
    return order[head], order[~head]


def _encode_run(key: np.ndarray, docs: np.ndarray, starts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sort suffixes, keep the first of equal ones, front-code them and cut the run by key range.

    The others are repeats already; they travel with the first part, without a key.
    """
    order = np.argsort(key.view(f"S{KEY_WORDS * 8}").ravel(), kind="stable")
    words = key.view(">u8").astype(np.uint64)[order]
    docs, starts = docs[order], starts[order]
    differs = np.ones((len(words), KEY_WORDS + 1), bool)
    differs[1:, :KEY_WORDS] = words[1:] != words[:-1]
    differs[0, 0] = True
    shared = differs.argmax(axis=1).astype(np.int8)
    head = shared < KEY_WORDS
    first, again = _repeats(np.cumsum(head), docs, starts)
    words, shared = words[head], shared[head]
    part = (words[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rows = []
    for a, b in zip(edges, np.append(edges[1:], len(part))):
        own = shared[a:b].copy()
        own[0] = 0
        tails = words[a:b][np.arange(KEY_WORDS) >= own[:, None]]
        rows.append((int(part[a]), own.tobytes(), _CODEC.compress(tails.astype(">u8").tobytes(), asbytes=True), docs[first[a:b]].astype(np.int64).tobytes(),
                     starts[first[a:b]].astype(np.int32).tobytes()))
    if len(again):
        rows.append((int(part[0]), None, None, docs[again].astype(np.int64).tobytes(),
                     starts[again].astype(np.int32).tobytes()))
    types = [pa.int32(), *[pa.binary()] * 4]
    names = ["part", "shared", "tails", "docs", "starts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _decode_run(shared: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Full keys of a front-coded run: a missing word is the last one written above it."""
    written = np.arange(KEY_WORDS) >= shared[:, None]
    place = np.cumsum(written).reshape(written.shape) - 1
    return tails[np.maximum.accumulate(np.where(written, place, 0), axis=0)]


def _merge_part(table: pa.Table) -> pa.Table:
    """Merge the runs of one key range and return the spans of suffixes seen before."""
    docs, starts, keys, shared, known = [], [], [], [], []
    for row in table.to_pylist():
        doc, start = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["starts"], np.int32)
        if row["shared"] is None:
            known.append((doc, start))
            continue
        docs.append(doc)
        starts.append(start)
        shared.append(np.frombuffer(row["shared"], np.int8))
        size = 8 * (KEY_WORDS * len(doc) - int(shared[-1].sum()))
        keys.append(_decode_run(shared[-1], np.frombuffer(_CODEC.decompress(row["tails"], size), ">u8").astype(np.uint64)))
    if keys:
        sizes = [len(d) for d in docs]
        doc, start = np.concatenate(docs), np.concatenate(starts)
        order, common = merge_runs(np.concatenate(keys), np.concatenate(shared), sizes)
        _, again = _repeats(np.cumsum(common < KEY_WORDS), doc[order], start[order])
        known.append((doc[order[again]], start[order[again]]))
    doc, begin, end = merge_windows(
        np.concatenate([s for _, s in known]).astype(np.int64), np.concatenate([d for d, _ in known]), WINDOW
    )
    return pa.table({"doc_id": doc, "begin": begin.astype(np.int32), "end": end.astype(np.int32)})


def merge_runs(keys: np.ndarray, shared: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of keys, laid end to end, with loser trees that know common prefixes.

    ``shared`` counts the words a key has in common with the one before it in its run.
    Returns the row numbers in sorted order, and for each the number of words it has in
    common with the row put out before it (0 where a new key range begins).
    """
    width = keys.shape[1]
    runs = 1 << max(len(sizes) - 1, 0).bit_length()
    text = np.ascontiguousarray(keys.astype(">u8")).view(f"S{width * 8}").ravel()
    splits = np.unique(text[LANE_ROWS // 2::LANE_ROWS])
    limits = np.cumsum([0, *sizes])
    cuts = np.zeros((len(splits) + 2, runs), np.int64)
    for run, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
        cuts[0, run], cuts[-1, run] = a, b
        cuts[1:-1, run] = a + np.searchsorted(text[a:b], splits)
    at, stop = cuts[:-1].copy(), cuts[1:]
    lanes = len(at)
    flat = keys.ravel()

    def match(lane, a, known_a, b, known_b):
        """Smaller key first: winner and loser with the words each shares with the last winner."""
        second = known_b > known_a
        common = np.where(second, known_a, known_b)
        tie = np.flatnonzero((known_a == known_b) & (known_a >= 0) & (known_a < width))
        left, right, depth = at[lane[tie], a[tie]] * width, at[lane[tie], b[tie]] * width, known_a[tie].copy()
        while len(tie):
            x, y = flat[left + depth], flat[right + depth]
            same = x == y
            second[tie[y < x]] = True
            depth += same
            common[tie] = depth
            more = same & (depth < width)
            tie, left, right, depth = tie[more], left[more], right[more], depth[more]
        return (np.where(second, b, a), np.where(second, known_b, known_a), np.where(second, a, b), common)

    loser, known = np.zeros((lanes, runs), np.int64), np.full((lanes, runs), -1, np.int64)
    every = np.arange(lanes)
    field = [(np.full(lanes, r), np.where(at[:, r] < stop[:, r], 0, -1)) for r in range(runs)]
    level = runs
    while level > 1:
        level //= 2
        for node in range(level):
            best, best_known, loser[:, level + node], known[:, level + node] = match(
                every, *field[2 * node], *field[2 * node + 1]
            )
            field[node] = (best, best_known)
    best, common = field[0]
    lane, order, prefix, lane_of = every, [], [], []
    while True:
        live = common >= 0
        lane, best, common = lane[live], best[live], common[live]
        if not len(lane):
            break
        row = at[lane, best]
        order.append(row)
        prefix.append(common)
        lane_of.append(lane)
        at[lane, best] = row + 1
        left = row + 1 < stop[lane, best]
        common = np.where(left, shared[np.where(left, row + 1, 0)], -1).astype(np.int64)
        node = (best + runs) // 2
        while runs > 1 and node[0] >= 1:
            best, common, loser[lane, node], known[lane, node] = match(
                lane, best, common, loser[lane, node], known[lane, node]
            )
            node = node // 2
    if not order:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    by_lane = np.argsort(np.concatenate(lane_of), kind="stable")
    return np.concatenate(order)[by_lane], np.concatenate(prefix)[by_lane]


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``cuts``, the list of spans of each document or null.

    The spans are stored first, so that finding them doesn't hold disk space while the
    texts are exchanged.
    """
    spans = stored_step(spans, "spans")
    free_shuffles(docs.sparkSession)
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("cuts"))
    return docs.select("doc_id", "text").join(lists, "doc_id", "left")


def kept_mask(length: int, cuts: list[dict] | None) -> tuple[np.ndarray, int]:
    """Which of ``length`` places no cut covers, and the number of separate runs removed."""
    depth = np.zeros(length + 1, np.int64)
    for cut in cuts or ():
        depth[cut["begin"]] += 1
        depth[cut["end"]] -= 1
    gone = np.cumsum(depth[:-1]) > 0
    return ~gone, int(np.count_nonzero(gone & ~np.append(False, gone[:-1])))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        cuts = block.rows.column("cuts").to_pylist()
        rows = []
        for i, doc in enumerate(block.ids.tolist()):
            data = block.data[block.offsets[i]:block.offsets[i + 1]]
            keep, spans = kept_mask(len(data), cuts[i])
            left = data[keep] if spans else data
            rows.append((doc, len(data), len(data) - len(left), spans, hashlib.sha256(left.tobytes()).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many bytes repeat earlier text, and the digest of what is left.

    ``n_spans`` counts maximal removed runs. Null texts have no bytes.
    """
    docs = documents(spark, data_dir)
    return cut_spans(docs, repeated_spans(docs)).mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        cuts = block.rows.column("cuts").to_pylist()
        texts = []
        for i in range(len(block.ids)):
            data = block.data[block.offsets[i]:block.offsets[i + 1]]
            keep, spans = kept_mask(len(data), cuts[i])
            if spans:  # a character stays whole if any of its bytes does
                head = np.flatnonzero((data & 0xC0) != 0x80)
                keep = np.repeat(np.logical_or.reduceat(keep, head), np.diff(np.append(head, len(data))))
                data = data[keep]
            texts.append(data.tobytes().decode())
        yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(texts, pa.string())], names=["doc_id", "text"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Documents with their repeated strings taken out.

    Text changes only where it repeats; documents of which nothing but white space is
    left are dropped, others keep all their columns, with ``n_chars`` counted anew
    where it exists. Documents that had no text before stay as they are.
    """
    new = cut_spans(docs, repeated_spans(docs)).where(F.col("cuts").isNotNull()).mapInArrow(_without_spans, "doc_id long, text string")
    joined = docs.join(new.withColumnRenamed("text", "_left"), "doc_id", "left")
    out = joined.where(F.col("_left").isNull() | (F.trim(F.regexp_replace("_left", r"\s+", " ")) != ""))
    out = out.withColumn("text", F.coalesce("_left", "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_left").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
