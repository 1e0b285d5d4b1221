"""Score texts by a hidden Markov model of their words.

Every word is written in a hidden state, and states follow each other. A state makes some words
likelier than they are in the whole corpus and others less likely: ``lift`` is that factor. Words
share lifts by a hash into ``BUCKETS`` buckets, so the model has a fixed size, while the count of
every word of the corpus decides how likely the word is within its bucket. A text's probability is
therefore that of its words' counts times the sum, over all paths of states, of the lifts.

Baum-Welch learns lifts and moves between states: tasks add up expected counts over their texts, and only
those sums are exchanged. A text is read in stretches of words that are worked on side by side.
Each gives a small matrix, the step from any state before it to any state after it; their
product is the forward recursion over the whole text, scaled on the way, with no word left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, find_words
from panelspark.llm.shared import documents, on_workers, text_blocks
from panelspark.session import free_shuffles, stored_step

#: Hidden states, buckets of words that share lifts, and rounds of learning.
STATES, BUCKETS, ROUNDS = 4, 1 << 16, 5
#: Count added to every word, one unknown word included.
ADDED = 0.1
#: Expected words that pull a state's lifts towards 1.
PRIOR = 100.0
#: Words of a stretch, words encoded together, and words whose paths are summed together.
STRETCH, BLOCK_WORDS, PATH_WORDS = 64, 1 << 20, 1 << 18

#: Stands for the end of a text among the hashes of words.
_END = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ENCODED = "block long, ids binary, sizes binary, held_out binary, codes binary, words array<long>, uses array<long>"


class Model(NamedTuple):
    """``start``: state before the first word; ``move[i, j]``: from i to j; ``lift[i, b]``: of bucket b in state i."""

    start: np.ndarray
    move: np.ndarray
    lift: np.ndarray


class Corpus(NamedTuple):
    """What was learned from: words, distinct words, and the probability of every bucket."""

    words: int
    distinct: int
    bucket: np.ndarray

    def probability(self, count: np.ndarray | float) -> np.ndarray | float:
        return (count + ADDED) / (self.words + ADDED * (self.distinct + 1))


def bucket_of(words: np.ndarray) -> np.ndarray:
    """Bucket of every hash; the end of a text has one of its own."""
    return np.where(words == _END, BUCKETS, words & (BUCKETS - 1))


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: a dictionary of word hashes, and every word as its number there."""
    def encoded(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, sizes, held_out, hashes = (np.concatenate(c) for c in zip(*parts))
        words, codes = np.unique(hashes, return_inverse=True)
        uses = np.bincount(codes[np.repeat(~held_out, sizes)], minlength=len(words))
        columns = [c.tobytes() for c in (ids.astype(np.int64), sizes.astype(np.int64), held_out, codes.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), *(pa.array([c], pa.binary()) for c in columns),
             pa.array([words], pa.list_(pa.int64())), pa.array([uses], pa.list_(pa.int64()))],
            names=[f.split()[0] for f in _ENCODED.split(", ")],
        )

    parts: list[tuple[np.ndarray, ...]] = []
    for block in text_blocks(batches):
        starts, ends, before = find_words(block.data, block.offsets)
        hashes = RollingHash(byte_values(_LOWER[block.data])).slices(starts, ends).view(np.int64)
        held_out = block.rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        parts.append((block.ids, np.diff(before) + 1, held_out, np.insert(hashes, before[1:], _END)))
        if sum(len(p[-1]) for p in parts) >= BLOCK_WORDS:
            yield encoded(parts)
            parts = []
    if parts:
        yield encoded(parts)


class Block(NamedTuple):
    """Texts as read back: ids, number of words of each, whether held out, codes of all words, and the dictionary."""

    ids: np.ndarray
    sizes: np.ndarray
    held_out: np.ndarray
    codes: np.ndarray
    words: np.ndarray


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    kinds = {"ids": np.int64, "sizes": np.int64, "held_out": bool, "codes": np.int32}
    for batch in batches:
        for i in range(batch.num_rows):
            arrays = [np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in kinds.items()]
            yield Block(*arrays, batch.column("words")[i].values.to_numpy())


def _pieces(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Some texts at a time, and where their words are; a longer text is taken whole."""
    ends = np.cumsum(sizes)
    cuts = [0, *np.flatnonzero(np.diff((ends - 1) // PATH_WORDS)) + 1, len(sizes)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield slice(first, last), slice(ends[first] - sizes[first], ends[last - 1])


class Paths:
    """All paths of states through some texts laid end to end.

    ``buckets`` has the bucket of every word, -1 for words that all states find equally likely; ``sizes`` how many each text has.
    """

    def __init__(self, model: Model, buckets: np.ndarray, sizes: np.ndarray):
        self.model, self.sizes = model, sizes
        stretches = -(-sizes // STRETCH)
        self.text = np.repeat(np.arange(len(sizes)), stretches)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = (np.cumsum(sizes) - sizes)[self.text] + self.number * STRETCH
        length = np.minimum(sizes[self.text] - self.number * STRETCH, STRETCH)
        self.order = np.argsort(-length, kind="stable")  # those that are still read come first
        self.reading = np.searchsorted(-length[self.order], -np.arange(length.max(initial=0)), "left")
        # the first words of all stretches, then the second ones, and so on
        self.buckets = buckets[np.concatenate([begin[self.order[:now]] + step for step, now in enumerate(self.reading)] or [begin])]
        self.lift = np.append(model.lift, np.ones((len(model.start), 1)), axis=1)[:, self.buckets]  # -1 finds the last column
        self.ends = np.cumsum(self.reading)
        self.first = np.cumsum(stretches) - stretches
        self.longest = np.argsort(-stretches, kind="stable")
        self.open = np.searchsorted(-stretches[self.longest], -np.arange(stretches.max(initial=0)), "left")

    def _steps(self) -> Iterator[tuple[int, int, slice]]:
        """Number of each step, how many stretches are still read then, and where their words are."""
        for step, (now, end) in enumerate(zip(self.reading.tolist(), self.ends.tolist())):
            yield step, now, slice(end - now, end)

    def _matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """From every state before a stretch to every state after it, and the logarithm of what was divided out."""
        k, n = len(self.model.start), len(self.order)
        product = np.repeat(np.eye(k)[:, :, None], n, axis=2)
        scale = np.zeros(n)
        for step, now, words in self._steps():
            product[:, :, :now] = np.matmul(self.model.move.T, product[:, :, :now]) * self.lift[:, words]
            if step % 8 == 7:
                most = product[:, :, :now].max(axis=(0, 1))
                product[:, :, :now] /= most
                scale[:now] += np.log(most)
        out, logs = np.empty_like(product), np.empty(n)
        out[:, :, self.order], logs[self.order] = product, scale
        return out, logs

    def forward(self, product: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State before every stretch, given the words before it, and the log of each text's total."""
        before = np.empty((len(self.model.start), len(self.text)))
        state = np.repeat(self.model.start[:, None], len(self.sizes), axis=1)
        total = np.zeros(len(self.sizes))
        for step, now in enumerate(self.open):
            at = self.first[self.longest[:now]] + step
            before[:, at] = state[:, :now]
            after = np.einsum("in,ijn->jn", state[:, :now], product[:, :, at])
            mass = after.sum(axis=0)
            state[:, :now] = after / mass
            total[:now] += np.log(mass) + scale[at]
        out = np.empty_like(total)
        out[self.longest] = total
        return before, out

    def log_total(self) -> np.ndarray:
        """Natural logarithm of the lifts of each text, summed over all paths."""
        return self.forward(*self._matrices())[1]

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves, and words of every bucket in every state."""
        model, k = self.model, len(self.model.start)
        product, scale = self._matrices()
        before, _ = self.forward(product, scale)
        after = np.ones((k, len(self.text)))  # what follows a stretch, by the state at its end
        for step in range(len(self.open) - 1, 0, -1):
            at = self.first[self.longest[:self.open[step]]] + step
            left = np.einsum("ijn,jn->in", product[:, :, at], after[:, at])
            after[:, at - 1] = left / left.sum(axis=0)
        before, after = before[:, self.order], after[:, self.order]
        ahead, share = [], np.empty_like(self.lift)
        for _, now, words in self._steps():
            moved = model.move.T @ before[:, :now]
            ahead.append((now, words, before[:, :now], moved))
            new = moved * self.lift[:, words]
            before = new / new.sum(axis=0)
        moves = np.zeros((k, k))
        while ahead:
            now, words, state, moved = ahead.pop()
            onward = after[:, :now] * self.lift[:, words]
            here = moved * onward
            total = here.sum(axis=0)
            share[:, words] = here / total
            moves += ((state / total) @ onward.T) * model.move
            left = model.move @ onward
            after[:, :now] = left / left.sum(axis=0)
        first = self.number[self.order] == 0
        start = model.start[:, None] * after[:, first]
        words = np.stack([np.bincount(self.buckets, s, model.lift.shape[1]) for s in share])
        return (start / start.sum(axis=0)).sum(axis=1), moves, words


def count_words(blocks: DataFrame) -> tuple[DataFrame, Corpus]:
    """``count`` of every ``word`` in the texts that aren't held out, and what they sum up to."""
    used = blocks.select(F.explode(F.arrays_zip("words", "uses")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.uses").alias("uses"))
    counts = stored_step(used.where("uses > 0").groupBy("word").agg(F.sum("uses").alias("count")), "word-counts")
    bucket = F.when(F.col("word") == _END, BUCKETS).otherwise(F.col("word").bitwiseAND(BUCKETS - 1))
    found = counts.groupBy(bucket.alias("bucket")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    at, n, distinct = (found.column(c).to_numpy() for c in ("bucket", "n", "distinct"))
    corpus = Corpus(int(n.sum()), int(distinct.sum()), np.zeros(BUCKETS + 1))
    corpus.bucket[at] = corpus.probability(n + ADDED * distinct - ADDED)
    return counts, corpus


def first_model(corpus: Corpus, states: int = STATES) -> Model:
    """States that prefer arbitrary words a little and tend to last."""
    lift = np.random.default_rng(11).lognormal(0, 0.5, (states, BUCKETS + 1))
    lift *= corpus.bucket.sum() / np.maximum(lift @ corpus.bucket, 1e-300)[:, None]
    lift[:, corpus.bucket == 0] = 1
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, lift)


def improve(blocks: DataFrame, corpus: Corpus, model: Model) -> Model:
    """One round of Baum-Welch over all texts that aren't held out."""
    k, width = model.lift.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, words = np.zeros((k, 1)), np.zeros((k, k)), np.zeros((k, width))
        for block in _blocks(batches):
            buckets = bucket_of(block.words)[block.codes[np.repeat(~block.held_out, block.sizes)]]
            sizes = block.sizes[~block.held_out]
            for texts, at in _pieces(sizes):
                one, two, three = Paths(model, buckets[at], sizes[texts]).expected()
                start[:, 0] += one
                moves += two
                words += three
        table = np.concatenate([words, moves, start], axis=1)  # columns: buckets, then states moved to, then the start
        used = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[i, used]) for i in range(k))],
                                         names=["at", *(f"s{i}" for i in range(k))])

    sums = blocks.select("ids", "sizes", "held_out", "codes", "words").mapInArrow(run, ", ".join(["at long", *(f"s{i} double" for i in range(k))]))
    total = np.zeros((k, width + k + 1))
    found = sums.groupBy("at").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)]).toArrow()
    total[:, found.column("at").to_numpy()] = [found.column(f"s{i}").to_numpy() for i in range(k)]
    words, moves, start = total[:, :width], total[:, width:-1] + 1, total[:, -1] + 1
    known = corpus.bucket / corpus.bucket.sum()
    share = (words + PRIOR * known) / (words.sum(axis=1, keepdims=True) + PRIOR)
    lift = np.where(known > 0, share / np.maximum(known, 1e-300), 1)
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), lift)


def score_texts(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """Log-probability of every text of ``docs``, learned from those that aren't ``held_out``.

    ``docs`` has a ``doc_id`` and a ``text``; other columns are ignored, rows without an id left out. Words are runs of
    anything but space and 0x09-0x0D, with A-Z lower-cased, and every text ends with one more, its end. A null text is
    empty. Returns ``doc_id``, ``held_out``, ``n_tokens`` (ends included), ``n_known`` of them that were learned,
    ``train_tokens`` learned from in all, and two log10 probabilities: ``base_score`` from the words' counts alone and
    ``score`` from the model. With nothing to learn from, both are 0.
    """
    spark = docs.sparkSession
    on_workers(spark)
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    blocks = stored_step(texts.mapInArrow(_encode, _ENCODED), "encoded-texts")
    learned, corpus = count_words(blocks)
    model = first_model(corpus)
    for _ in range(rounds if corpus.words else 0):
        model = improve(blocks, corpus, model)
    free_shuffles(spark)

    words = blocks.select("block", F.posexplode("words").alias("at", "word"))
    counts = words.join(learned, "word").select(F.col("block").alias("in_block"), "at", "count")

    def score(encoded: pa.Table, known: pa.Table) -> pa.Table:
        (block,) = _blocks(encoded.to_batches())
        count = np.zeros(len(block.words), np.int64)
        count[known.column("at").to_numpy()] = known.column("count").to_numpy()
        buckets = np.where(count > 0, bucket_of(block.words), -1)[block.codes]
        first = np.cumsum(block.sizes) - block.sizes
        base = np.add.reduceat(np.log10(corpus.probability(count))[block.codes], first)
        lifts = [Paths(model, buckets[at], block.sizes[texts]).log_total() for texts, at in _pieces(block.sizes)]
        columns = {
            "doc_id": block.ids, "held_out": block.held_out, "n_tokens": block.sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64)[block.codes], first),
            "train_tokens": np.full(len(first), corpus.words), "base_score": base, "score": base + np.concatenate(lifts) / np.log(10),
        }
        return pa.table(columns)

    return blocks.drop("uses").groupBy("block").cogroup(counts.groupBy("in_block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out_tenth() -> Column:
    """One document in ten, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table, learning from nine documents in ten."""
    return score_texts(documents(spark, data_dir), held_out_tenth())
