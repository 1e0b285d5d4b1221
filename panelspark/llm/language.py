"""Tell the language of a text by unigram pieces, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways. Its probability in a language is
the sum over all of them of the product of the piece probabilities, which a forward
pass over the word computes. Piece probabilities per language are learned by
expectation-maximisation from labelled words. Since words are independent of each
other, a task scores every distinct word once and adds up the words of each text.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.shared import documents, on_workers, release_memory, tokenizer_file
from panelspark.session import stored_step

#: Labelled documents per language that the model is fitted on, roughly, at any size of the table.
TRAIN_DOCS = 1000
#: Rounds of expectation-maximisation, and the pseudo-count of every piece.
ROUNDS, SMOOTHING = 3, 0.01
#: Longest vocabulary piece used, in bytes.
LONGEST = 12
#: Distinct words whose scores a task keeps.
CACHE_WORDS = 400_000
#: Name given to texts without a letter.
UNKNOWN = "und"
#: File of the pieces.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    found = _LETTERS.findall(text.lower())
    if not found or "".join(found).isalpha():
        return found
    # regular expressions take numerals such as ½ or Ⅷ for parts of words
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class Pieces(NamedTuple):
    """A fixed vocabulary as sorted hashes of its byte strings; every single byte is a piece."""

    hashes: np.ndarray

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Pieces of a rank file with one base64 string and rank per line. Case is ignored."""
        with open(path, "rb") as lines:
            words = {base64.b64decode(line.split()[0]).decode(errors="replace").strip().lower() for line in lines if line.strip()}
        strings = {w.encode() for w in words if _LETTERS.fullmatch(w) and len(w.encode()) <= LONGEST}
        return cls.of(strings | {bytes([i]) for i in range(256)})

    @classmethod
    def of(cls, strings: Iterable[bytes]) -> Pieces:
        return cls(np.unique(np.array([_hash_one(s) for s in strings], np.uint64)))


class Model(NamedTuple):
    """Languages, and the log-probability of each piece (rows) in each of them."""

    pieces: Pieces
    languages: list[str]
    log_p: np.ndarray


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hash_one(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = ((value ^ (byte + 1)) * int(_STEP)) & 0xFFFFFFFFFFFFFFFF
        value ^= value >> 29
    return value


def _lookup(words: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Start, end, rows and piece numbers of the pieces in words of one length (a byte matrix)."""
    for start in range(words.shape[1]):
        value = np.zeros(len(words), np.uint64)
        for end in range(start + 1, min(start + LONGEST, words.shape[1]) + 1):
            value = (value ^ (words[:, end - 1].astype(np.uint64) + np.uint64(1))) * _STEP
            value ^= value >> np.uint64(29)
            at = np.minimum(np.searchsorted(pieces.hashes, value), len(pieces.hashes) - 1)
            rows = np.flatnonzero(pieces.hashes[at] == value)
            if len(rows):
                yield start, end, rows, at[rows]


def _forward(words: np.ndarray, arcs: list, log_p: np.ndarray) -> np.ndarray:
    """Log-probability of every prefix of the words: positions, words, languages."""
    total = np.full((words.shape[1] + 1, len(words), log_p.shape[1]), -np.inf)
    total[0] = 0
    for start, end, rows, piece in arcs:
        total[end, rows] = np.logaddexp(total[end, rows], total[start, rows] + log_p[piece])
    return total


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and byte matrix of the words of each length."""
    length = np.array([len(w) for w in words])
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        for part in np.array_split(rows, 1 + len(rows) * int(n) // 500_000):
            yield part, np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), n)


def word_scores(words: list[bytes], model: Model) -> np.ndarray:
    """Log-probability of every word in every language, summed over its segmentations."""
    out = np.zeros((len(words), len(model.languages)))
    for rows, matrix in _by_length(words):
        out[rows] = _forward(matrix, list(_lookup(matrix, model.pieces)), model.log_p)[-1]
    return out


def _expected(words: list[bytes], counts: np.ndarray, model: Model) -> np.ndarray:
    """Expected uses of every piece per language, given how often each word occurs in it."""
    out = np.zeros_like(model.log_p)
    for rows, matrix in _by_length(words):
        arcs = list(_lookup(matrix, model.pieces))
        ahead = _forward(matrix, arcs, model.log_p)
        behind = np.full_like(ahead, -np.inf)
        behind[-1] = 0
        for start, end, row, piece in sorted(arcs, key=lambda a: -a[0]):
            behind[start, row] = np.logaddexp(behind[start, row], behind[end, row] + model.log_p[piece])
        for start, end, row, piece in arcs:
            share = np.exp(ahead[start, row] + model.log_p[piece] + behind[end, row] - ahead[-1, row])
            np.add.at(out, piece, share * counts[rows[row]])
    return out


def fit(docs: DataFrame, pieces: Pieces, train_docs: int = TRAIN_DOCS) -> Model | None:
    """Learn piece probabilities from documents with a ``doc_id``, ``text`` and ``lang``.

    About ``train_docs`` documents of each language are used, chosen by a hash of their
    ``doc_id``; languages with fewer are used whole. Rows with a null in either column are skipped. None if
    no labelled document has a letter.
    """
    on_workers(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.create_map(*[x for r in sizes for x in (F.lit(r["lang"]), F.lit(train_docs / r["count"]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    words = stored_step(
        chosen.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not languages:
        return None
    log_p = np.full((len(pieces.hashes), len(languages)), -np.log(len(pieces.hashes)))
    for _ in range(ROUNDS):
        model = Model(pieces, languages, log_p)
        uses = words.mapInArrow(lambda batches, m=model: _uses(batches, m), "piece int, language int, uses double")
        total = np.full_like(log_p, SMOOTHING)
        for row in uses.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow().to_batches():
            piece, language, n = (c.to_numpy(zero_copy_only=False) for c in row.columns)
            total[piece, language] += n
        log_p = np.log(total / total.sum(axis=0))
    return Model(pieces, languages, log_p)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(_words(text))
        rows = [(lang, w.encode(), n) for lang, own in counts.items() for w, n in own.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.int64()))], names=["lang", "word", "n"]
            )


def _uses(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    number = {name: i for i, name in enumerate(model.languages)}
    total = np.zeros_like(model.log_p)
    for batch in batches:
        counts = np.zeros((batch.num_rows, len(number)))
        lang = [number[x] for x in batch.column("lang").to_pylist()]
        counts[np.arange(len(lang)), lang] = batch.column("n").to_numpy()
        total += _expected(batch.column("word").to_pylist(), counts, model)
    piece, language = np.nonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(total[piece, language])],
        names=["piece", "language", "uses"],
    )


class Scorer:
    """Scores texts, remembering the distinct words met so far."""

    def __init__(self, model: Model):
        self.model = model
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and its log-probability in each language."""
        words = [_words(t) if t else [] for t in texts]
        if len(self.place) > CACHE_WORDS:
            self.place.clear()
            self.scores = self.scores[:0]
        new = list({w for own in words for w in own}.difference(self.place))
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores([w.encode() for w in new], self.model)])
        size = np.array([len(own) for own in words])
        total = np.zeros((len(texts), len(self.model.languages)))
        for i, own in enumerate(words):
            if own:
                total[i] = self.scores[np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))].sum(axis=0)
        return size, total


def detect(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's belief in it from 0 to 1.

    Only ``text`` is looked at, the whole of it. A text that is null or has no letter,
    or any text if there is no model, gets :data:`UNKNOWN` and 0. Equal beliefs go to
    the language first in the alphabet. Columns of these two names are replaced.
    """
    on_workers(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string", "score double"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model) if model else None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                names, beliefs = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if scorer:
                    size, total = scorer.texts(part.column("text").to_pylist())
                    best = total.argmax(axis=1)
                    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, size)]
                    beliefs = np.where(size > 0, share, 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(beliefs)],
                                                 names=[*part.schema.names, "lang_pred", "score"])
        del scorer
        release_memory()

    return kept.mapInArrow(run, schema)


def held_out() -> F.Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned from those not held out.

    ``vocabulary`` is a rank file of a public byte-level tokenizer, by default the one
    for many languages in the tokenizer folder.
    """
    docs = documents(spark, data_dir)
    model = fit(docs.where(~held_out()), Pieces.read(vocabulary or tokenizer_file(VOCABULARY)))
    found = detect(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unknown_language(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents whose text is in a language, all columns kept: those without a letter go.

    ``docs`` has a unique ``doc_id``, a ``text`` and a ``lang``. If no text with a letter has a label, nothing is known and all go.
    """
    model = fit(docs, Pieces.read(vocabulary or tokenizer_file(VOCABULARY)))
    unknown = detect(docs.select("doc_id", "text"), model).where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return docs.join(stored_step(unknown, "unknown-language"), "doc_id", "left_anti").select(*docs.columns)
