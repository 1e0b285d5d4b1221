"""Find benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Passages and benchmark items are compared in the space that a singular value
decomposition of all TF-IDF passages spans, where texts on the same matter are close.
Each item is held against passages of about its own length, and what counts is how much
of the item a passage holds there, whatever else it says. Word-for-word copies are looked
up as well, so that none depends on the space. What is found is then checked word by
word: the longest common subsequence has to cover most of the item, and its answer has to
be there as well.

Only words of the benchmark can tie a passage to an item, so documents are read once
into lists of such words; everything later works on these. The benchmark, a fixed
reference collection, must fit into the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, find_words
from panelspark.llm.shared import documents, on_workers, text_blocks
from panelspark.session import stored_step

#: Words in a step, at each of which passages start, and steps in the passages that shape the space.
STEP, STEPS = 16, 4
#: Dimensions of the latent space.
RANK = 256
#: Least part of an item that a candidate holds, as lengths along the item in the latent space.
CLOSE = 0.25
#: Words at the start of an item by which word-for-word copies are looked up.
OPENING = 8
#: Items that are compared in one go.
ITEMS = 256
#: How far strong directions, those of common words, are scaled down: 0 not at all, 1 to one length.
POWER = 0.5
#: Least share of an item's words in common with a passage, and of those of its answer.
COMMON, ANSWERED = 0.7, 0.5
#: Items with fewer words are too short to tell a rewording from chance: they and their answers must be there in full.
LEAST_WORDS = 8
#: Rows that are summed in one go.
RUN = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32

FOUND = "doc_id long, item_id long, begin int, cosine double, common_share double"


class Item(NamedTuple):
    """A benchmark item as vocabulary numbers, and those of its answer."""

    item_id: int
    words: np.ndarray
    answer: np.ndarray


class Benchmark(NamedTuple):
    vocabulary: np.ndarray
    items: list[Item]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z lower-cased and without ASCII punctuation, and words before each text."""
    data = _FOLD[data]
    starts, ends, before = find_words(data, offsets)
    return RollingHash(byte_values(data)).slices(starts, ends), before


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    """Read items with an ``item_id``, a ``text`` and perhaps an ``answer``.

    Without an answer, the last sentence of the text is taken for it. Null items
    and those without a word are left out.
    """
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    texts = []
    for row in benchmark.select(*columns).where("item_id is not null and text is not null").collect():
        words = _hashes(row["text"])
        if len(words):
            sentences = [s for s in row["text"].replace("\n", " ").split(".") if s.strip()]
            texts.append((row["item_id"], words, _hashes((row["answer"] if len(columns) > 2 else None) or sentences[-1])))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.concatenate(t[1:]) for t in texts)]))
    number = lambda words: np.searchsorted(vocabulary, words) + 1
    return Benchmark(vocabulary, [Item(i, number(w), number(a)) for i, w, a in texts])


def _read(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents as vocabulary numbers from 1, with 0 for every other word."""
    for block in text_blocks(batches):
        words, before = _words(block.data, block.offsets)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        terms = np.where(vocabulary[at] == words, at + 1, 0).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(terms))],
            names=["doc_id", "terms"],
        )


class Steps(NamedTuple):
    """Known words of some documents, numbered by step; documents start at ``first`` steps."""

    term: np.ndarray
    step: np.ndarray
    first: np.ndarray


def _steps(batch: pa.RecordBatch) -> Steps:
    lists = batch.column("terms")
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.append(0, np.cumsum(-(-size // STEP)))
    terms = lists.flatten().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(terms)) - np.repeat(np.cumsum(size) - size, size)
    known = np.flatnonzero(terms)
    return Steps(terms[known] - 1, first[doc[known]] + place[known] // STEP, first)


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _passages_with(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Passages (here side by side) that hold each term, and their number as term -1."""
    total, passages = np.zeros(size, np.int64), 0
    for batch in _slices(batches):
        steps = _steps(batch)
        passages += int(steps.first[-1]) // STEPS + 1
        both = np.unique(steps.step // STEPS * size + steps.term)
        total += np.bincount(both % size, minlength=size)
    terms = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(-1, terms), pa.int32()), pa.array(np.append(passages, total[terms]))], names=["term", "n"]
    )


def _sum_rows(key: np.ndarray, table: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Sum ``table[row]`` over entries with the same ``key``; keys are sorted.

    Adds the first entries of all runs, then the second ones, and so on, which keeps the
    rows at hand in the processor's cache. Long runs are cut, and their parts summed again.
    """
    out = np.zeros((size, table.shape[1]), np.float32)
    while len(key):
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        place = np.arange(len(key)) - np.repeat(head, np.diff(np.append(head, len(key))))
        start = np.flatnonzero(place % RUN == 0)
        count = np.diff(np.append(start, len(key)))
        order = np.argsort(-count, kind="stable")
        begin, longer = start[order], len(start) - np.cumsum(np.bincount(count, minlength=RUN + 1))
        sums = table[row[begin]]
        for k in range(1, RUN):
            sums[:longer[k]] += table[row[begin[:longer[k]] + k]]
        if len(start) == len(head):
            out[key[begin]] = sums
            break
        key, table, row = key[start], sums, np.argsort(order)
    return out


def _sketch(batches: Iterable[pa.RecordBatch], weight: np.ndarray, probe: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of A'A times a random matrix, for the TF-IDF passages A, in bands of terms."""
    total = np.zeros(probe.shape, np.float64)
    weighted = (weight[:, None] * probe).astype(np.float32)
    for batch in _slices(batches):
        steps = _steps(batch)
        passage = steps.step // STEPS
        if len(passage):
            seen = _sum_rows(passage, weighted, steps.term, int(passage[-1]) + 1)
            order = np.argsort(steps.term, kind="stable")
            total += _sum_rows(steps.term[order], seen, passage[order], len(weight))
    total *= weight[:, None]
    bands = range(0, len(weight), 16)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(bands), pa.int32()), pa.array([total[b:b + 16].tobytes() for b in bands], pa.binary())], names=["band", "part"]
    )


def _add_bands(table: pa.Table) -> pa.Table:
    parts = [np.frombuffer(p.as_py()) for p in table.column("part")]
    return pa.table({"band": table.column("band")[:1], "part": pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())})


def latent_space(terms: DataFrame, size: int, rank: int = RANK) -> np.ndarray:
    """Coordinates of each of ``size`` terms in the leading singular directions of all passages.

    One pass counts passages per term for the weights, another multiplies the weighted
    passages with a random matrix. The factors follow from that product alone.
    """
    counts = terms.mapInArrow(lambda b: _passages_with(b, size), "term int, n long").groupBy("term").agg(F.sum("n")).toArrow()
    term, n = (c.to_numpy() for c in counts.columns)
    held = np.zeros(size)
    held[term[term >= 0]] = n[term >= 0]
    weight = np.log((1 + n[term < 0].sum()) / (1 + held))
    rank = min(rank, size)
    probe = np.linalg.qr(np.random.default_rng(11).standard_normal((size, rank)))[0]
    bands = terms.mapInArrow(lambda b: _sketch(b, weight, probe), "band int, part binary").groupBy("band").applyInArrow(
        _add_bands, "band int, part binary"
    ).toArrow().sort_by("band")
    if not len(bands):
        return np.zeros((size, rank), np.float32)
    image = np.concatenate([np.frombuffer(p.as_py()).reshape(-1, rank) for p in bands.column("part")])
    core, turn = np.linalg.eigh((probe.T @ image + image.T @ probe) / 2)
    core = np.maximum(core, max(core.max(initial=0), 1e-9) * 1e-9)
    direction, length, _ = np.linalg.svd(image @ turn / np.sqrt(core), full_matrices=False)
    return (weight[:, None] * direction / np.maximum(length, max(length.max() * 1e-3, 1e-30)) ** POWER).astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits."""
    return _common(_places(item), len(item), passage.tolist())


def _places(item: np.ndarray) -> dict[int, int]:
    """For each word of an item a number with the bits of its places set."""
    place: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        place[word] = place.get(word, 0) | 1 << i
    return place


def _common(place: dict[int, int], size: int, passage: list[int]) -> int:
    row = full = (1 << size) - 1
    for word in passage:
        if word in place and (hit := row & place[word]):
            row = (row + hit | row - hit) & full
    return size - row.bit_count()


def _reach(size: int) -> int:
    """Words of a passage for an item of ``size`` words: room for half as many more, and for a start inside a step."""
    return size + size // 2 + STEP


def _copies(terms: np.ndarray, items: list[Item]) -> dict[int, np.ndarray]:
    """Where items stand word for word in ``terms``, by the items' places in the list."""
    opening: dict[int, dict[int, list[int]]] = {}
    for i, item in enumerate(items):
        size = min(len(item.words), OPENING)
        key = int(RollingHash(item.words[:size].astype(np.uint64)).windows(size)[0])
        opening.setdefault(size, {}).setdefault(key, []).append(i)
    found, text = {}, RollingHash(terms.astype(np.uint64))
    for size, keys in opening.items():
        windows = text.windows(size)
        known = np.array(sorted(keys), np.uint64)
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows)
        for key in np.unique(windows[hits]).tolist():
            starts = hits[windows[hits] == np.uint64(key)]
            for i in keys[key]:
                words = items[i].words
                at = starts[starts + len(words) <= len(terms)]
                found[i] = at[(terms[at[:, None] + np.arange(len(words))] == words).all(axis=1)]
    return found


def _search(batches: Iterable[pa.RecordBatch], items: list[Item], space: np.ndarray) -> Iterator[pa.RecordBatch]:
    target = np.stack([space[i.words - 1].sum(axis=0) for i in items])
    scaled = target / np.maximum((target * target).sum(axis=1, keepdims=True), 1e-12)
    places = [_places(i.words) for i in items]
    needed = [(COMMON, ANSWERED) if len(i.words) >= LEAST_WORDS else (1, 1) for i in items]
    bits = np.zeros(len(space) + 1, np.uint64)
    for batch in _slices(batches):
        steps = _steps(batch)
        lists = batch.column("terms")
        terms = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        starts = np.append(0, ends)
        count = int(steps.first[-1])
        doc = np.repeat(np.arange(batch.num_rows), np.diff(steps.first))
        word = starts[doc] + (np.arange(count) - steps.first[doc]) * STEP
        sums = _sum_rows(steps.step, space, steps.term, count)
        copies = _copies(terms, items)
        padded = np.append(terms, np.zeros(max(_reach(len(i.words)) for i in items), terms.dtype))
        best: dict[tuple[int, int], tuple] = {}
        last: dict[int, np.ndarray] = {}
        for i, item in enumerate(items):
            if i % ITEMS == 0:
                held = np.zeros((min(ITEMS, len(items) - i), count + 1))
                np.cumsum(scaled[i:i + ITEMS] @ sums.T, axis=1, out=held[:, 1:])
            size, reach = len(item.words), _reach(len(item.words))
            long = -(-reach // STEP)
            if long not in last:
                last[long] = np.minimum(np.arange(count) + long, steps.first[doc + 1])
            near = np.flatnonzero(held[i % ITEMS].take(last[long]) - held[i % ITEMS][:-1] >= CLOSE)
            bits[item.words] = np.uint64(1) << (np.arange(size) % 64).astype(np.uint64)
            absent = np.bitwise_or.reduce(bits[item.words])
            absent = absent & ~np.bitwise_or.reduce(bits.take(padded.take(word[near][:, None] + np.arange(reach))), axis=1)
            bits[item.words] = 0
            near = near[size - np.bitwise_count(absent).astype(np.int64) >= COMMON * size] if size >= LEAST_WORDS else near[:0]
            if len(copies.get(i, ())):
                near = np.union1d(near, np.searchsorted(word, copies[i], "right") - 1)
            for step in near.tolist():
                d, begin = int(doc[step]), int(word[step])
                share = _common(places[i], size, terms[begin:min(begin + reach, ends[d])].tolist()) / size
                if share < needed[i][0] or (share, starts[d] - begin) <= best.get((d, i), (0,))[:2]:
                    continue
                around = terms[begin:min(begin + max(STEP * STEPS, reach + _reach(len(item.answer))), ends[d])]
                if common_words(item.answer, around) >= needed[i][1] * len(item.answer):
                    passage = sums[step:last[long][step]].sum(axis=0)
                    cosine = passage @ target[i] / max(np.linalg.norm(passage) * np.linalg.norm(target[i]), 1e-12)
                    best[d, i] = share, int(starts[d]) - begin, float(cosine)
        ids = batch.column("doc_id").to_pylist()
        rows = [(ids[d], items[i].item_id, -begin, cosine, share) for (d, i), (share, begin, cosine) in best.items()]
        if rows:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=[f.split()[0] for f in FOUND.split(", ")])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: one row for each such pair.

    ``begin`` is the word at which the best passage starts, ``common_share`` the share of
    the item found there in order. ``docs`` has a unique ``doc_id`` and a ``text``; documents
    without text, like clean ones, give no rows.
    """
    spark = docs.sparkSession
    on_workers(spark)
    known = read_benchmark(benchmark)
    if not known.items:
        return spark.createDataFrame([], FOUND)
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    terms = stored_step(rows.mapInArrow(lambda b: _read(b, known.vocabulary), "doc_id long, terms array<int>"), "terms")
    space = latent_space(terms, len(known.vocabulary))
    return terms.mapInArrow(lambda b: _search(b, known.items, space), FOUND)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold items of the ``benchmark`` table, with the items."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without benchmark items, all columns kept."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
