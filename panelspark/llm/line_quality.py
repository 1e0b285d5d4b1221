"""Judge documents by their lines: content or boilerplate, labelled as a sequence.

A linear-chain conditional random field scores what each line looks like and which
label follows which. It is fitted to documents of known quality, every line taking
the label of its document; Viterbi decoding then labels the lines of any text at
once. A document stays if most of its words stand in content lines, unless it fails
two plain rules: too few words, or too many in repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, find_words, mix, within
from panelspark.llm.shared import Block, documents, on_workers, text_blocks

#: Labelled documents that the field is fitted to, roughly, at any size of the table.
TRAIN_DOCS = 2000
#: Lines per training sequence; longer documents are cut into several.
TRAIN_LINES = 64
#: Least share of words in content lines for a document to stay.
CONTENT_SHARE = 0.5
#: Fewest words, and the highest percentage of them in repeated phrases of ``PHRASE`` words.
MIN_WORDS, MAX_REPEATED, PHRASE = 20, 30, 8

#: Upper bounds of the levels that each property of a line is cut into.
LEVELS = {
    "words": (0, 3, 10, 30), "word_length": (3, 6, 10, 20), "symbols": (0.0, 0.02, 0.1, 0.5),
    "digits": (0.0, 0.05, 0.2, 0.5), "capitals": (0.03, 0.1, 0.3, 0.7), "marks": (0.02, 0.1, 0.25, 0.5),
    "shouts": (0.0, 0.05, 0.2, 0.5), "repeated": (0,),
}
_WIDTH = 5
FEATURES = _WIDTH * len(LEVELS)


def _byte_set(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS = _byte_set(b"#*$%&|<>")
_DIGITS = _byte_set(b"0123456789")
_CAPITALS = _byte_set(bytes(range(65, 91)))
_MARKS = _byte_set(b".,;:?\"'()-")
_SHOUTS = _byte_set(b"!")
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


class Field(NamedTuple):
    """Weights of a label (boilerplate 0, content 1) per line feature and per pair of labels."""

    lines: np.ndarray
    pairs: np.ndarray


class Lines(NamedTuple):
    """The lines of a block: features, words, and lines before each document."""

    features: np.ndarray
    words: np.ndarray
    before: np.ndarray


def _counter(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=out[1:])
    return out


def measure(block: Block) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts per document, and what each of its lines looks like."""
    data, offsets, docs = block.data, block.offsets, len(block.ids)
    starts, ends, before = find_words(data, offsets)
    rolling = RollingHash(byte_values(data))
    doc_words = np.diff(before)
    marks = np.zeros(len(data) + 1, np.int32)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    in_word = _counter(_CHARACTERS[data] & (np.cumsum(marks[:-1]) > 0))
    symbols = _counter(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    doc = np.repeat(np.arange(docs), np.diff(np.searchsorted(breaks, offsets)) + 1)
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    words = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    text = mix(rolling.slices(line_start, line_end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(text, kind="stable")
    repeated = np.zeros(len(text), bool)
    repeated[order[1:]] = text[order[1:]] == text[order[:-1]]
    repeated &= words > 0

    phrase, of = within(before, PHRASE)
    same = mix(RollingHash(rolling.slices(starts, ends)).slices(phrase, phrase + PHRASE) + of.astype(np.uint64))
    ranked = np.sort(same)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    cover = np.zeros(len(starts) + 1, np.int32)
    if len(twice):
        hit = phrase[twice[np.minimum(np.searchsorted(twice, same), len(twice) - 1)] == same]
        np.add.at(cover, hit, 1)
        np.add.at(cover, hit + PHRASE, -1)
    covered = _counter(np.cumsum(cover[:-1]) > 0)

    counts = {
        "n_words": doc_words, "word_chars": in_word[offsets[1:]] - in_word[offsets[:-1]],
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": np.bincount(doc[repeated], minlength=docs), "n_repeat_words": covered[before[1:]] - covered[before[:-1]],
    }
    size = np.maximum(in_word[line_end] - in_word[line_start], 1)
    share = lambda c: (c[line_end] - c[line_start]) / size
    properties = [
        words, size / np.maximum(words, 1), share(symbols), share(_counter(_DIGITS[data])), share(_counter(_CAPITALS[data])),
        share(_counter(_MARKS[data])), share(_counter(_SHOUTS[data])), repeated,
    ]
    levels = [np.searchsorted(limits, p) + i * _WIDTH for i, (p, limits) in enumerate(zip(properties, LEVELS.values()))]
    lines = Lines(np.stack(levels, axis=1).astype(np.int16), words, np.searchsorted(doc, np.arange(docs + 1)))
    return counts, lines


def _longest_first(before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step of all sequences side by side: the sequences still running and their line."""
    size = np.diff(before)
    order = np.argsort(-size, kind="stable")
    running = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    for step, n in enumerate(running):
        yield order[:n], before[order[:n]] + step


def decode(field: Field, features: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The most likely labels of all lines (Viterbi); ties go to boilerplate."""
    score = field.lines[features].sum(axis=1)
    best = np.zeros((len(before) - 1, 2))
    came = np.zeros((len(features), 2), np.int8)
    steps = list(_longest_first(before))
    for i, (seq, line) in enumerate(steps):
        if i:
            ways = best[seq][:, :, None] + field.pairs
            came[line] = ways.argmax(axis=1)
            best[seq] = ways.max(axis=1)
        best[seq] += score[line]
    label = np.zeros(len(features), np.int8)
    now = best.argmax(axis=1)
    for seq, line in reversed(steps):
        last = line == before[seq + 1] - 1
        now[seq] = np.where(last, best[seq].argmax(axis=1), now[seq])
        label[line] = now[seq]
        now[seq] = came[line, now[seq]]
    return label


def fit_field(features: np.ndarray, labels: np.ndarray, before: np.ndarray, steps: int = 120) -> Field:
    """Weights that make the given labels most likely, by gradient ascent with a small penalty."""
    lines, pairs = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    path = list(_longest_first(before))
    n = len(labels)
    seen_lines, seen_pairs = np.zeros_like(lines), np.zeros_like(pairs)
    np.add.at(seen_lines, (features, labels[:, None]), 1)
    joined = np.setdiff1d(np.arange(1, n), before)
    np.add.at(seen_pairs, (labels[joined - 1], labels[joined]), 1)
    speed = [np.full_like(lines, 1e-8), np.full_like(pairs, 1e-8)]
    for _ in range(steps):
        score = lines[features].sum(axis=1)
        ahead, behind = score.copy(), np.zeros_like(score)
        for i, (seq, line) in enumerate(path):
            if i:
                ahead[line] += np.logaddexp.reduce(ahead[line - 1][:, :, None] + pairs, axis=1)
        for i in range(len(path) - 1, 0, -1):
            line = path[i][1]
            behind[line - 1] = np.logaddexp.reduce(pairs + (score[line] + behind[line])[:, None, :], axis=2)
        belief = ahead + behind
        whole = np.logaddexp.reduce(belief, axis=1, keepdims=True)
        belief = np.exp(belief - whole)
        due_lines, due_pairs = np.zeros_like(lines), np.zeros_like(pairs)
        for k in range(2):
            due_lines[:, k] = np.bincount(features.ravel(), np.repeat(belief[:, k], features.shape[1]), FEATURES)
        both = ahead[joined - 1][:, :, None] + pairs + (score[joined] + behind[joined])[:, None, :]
        due_pairs = np.exp(both - whole[joined][:, :, None]).sum(axis=0)
        for weight, seen, due, past in zip((lines, pairs), (seen_lines, seen_pairs), (due_lines, due_pairs), speed):
            slope = (seen - due) / n - 1e-4 * weight
            past += slope**2
            weight += 0.3 * slope / np.sqrt(past)
    return Field(lines, pairs)


def fit(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Field:
    """Fit a field to documents whose ``quality`` (1 good, 0 bad) is given in ``labels``.

    About ``train_docs`` labelled documents are used, chosen by a hash of ``doc_id``. Of a
    rare kind more are taken than its share, a tenth of that number or all there are, so that
    it is learned from as well. Null labels are skipped. Without both kinds of documents every
    line counts as content.
    """
    on_workers(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for quality, count in counts.items():
        share = F.when(F.col("quality") == quality, max(train_docs / sum(counts.values()), train_docs / 10 / count)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        _training_lines, "quality int, features array<smallint>"
    ).toArrow()
    quality = rows.column("quality").to_numpy()
    if len(set(quality.tolist())) < 2:
        return Field(np.tile([0.0, 1.0], (FEATURES, 1)), np.zeros((2, 2)))
    features = np.concatenate([np.asarray(x, np.int16) for x in rows.column("features").to_pylist()]).reshape(-1, len(LEVELS))
    size = np.array([len(x) // len(LEVELS) for x in rows.column("features")])
    return fit_field(features, np.repeat(quality, size), np.append(0, np.cumsum(size)))


def _training_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        lines = measure(block)[1]
        quality = block.rows.column("quality").to_pylist()
        rows = [
            (quality[i], lines.features[a:min(a + TRAIN_LINES, lines.before[i + 1])].ravel())
            for i in range(len(block.ids)) for a in range(lines.before[i], lines.before[i + 1], TRAIN_LINES)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int16()))],
            names=["quality", "features"],
        )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, field: Field) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, the counts, ``base_failed`` (a plain rule is broken), ``kept``
    and ``content_share``, the share of words in content lines. Null and empty texts
    have no words and fail.
    """
    on_workers(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            counts, lines = measure(block)
            label = decode(field, lines.features, lines.before)
            content = np.append(0, np.cumsum(lines.words * label))
            share = np.diff(content[lines.before]) / np.maximum(counts["n_words"], 1)
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, pa.int64()), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                 pa.array(failed), pa.array(~failed & (share >= CONTENT_SHARE)), pa.array(share)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "content_share"],
            )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, kept boolean, content_share double"])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, by a field fitted to the ``labels`` table."""
    docs = documents(spark, data_dir)
    return judge(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
