"""Pack tokenised documents into training windows that all have the corpus's mixture.

Documents wait in one queue per source. Every window takes from each queue the share
that the source has in the corpus. Shares are rarely whole tokens; what a queue is owed
is its deficit, carried into the next window, so the mixture never drifts. A small source
waits until it is owed a useful piece and then gives that piece, so its share holds over
several windows. How much a queue has given after any number of windows follows from the
totals alone. Every task can therefore fill its part of every window without waiting for
another, and deficits carry over from task to task.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.numbering import SLICES, with_offsets
from panelspark.llm.shared import documents, on_workers, text_blocks, tokenizer_file
from panelspark.session import stored_step

#: Tokens in a window, and the id that ends every document.
WINDOW, END_ID = 2048, 1
#: File of the tokenizer.
TOKENIZER = "word_bpe_49k.json"
#: Sources with less than one part in so many take turns in one queue, so that windows aren't made of crumbs.
LEAST_SHARE = 64
#: Tokens that a small source is owed before its turn comes.
TURN = 64
#: Distinct words whose ids a worker keeps, give or take those of one block of texts.
CACHE_WORDS = 300_000
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 2 << 20

#: A control character that stands between words that are encoded together.
MARK = "\x02"

#: White space that only some tokenizers split at; texts with it are encoded whole.
_UNUSUAL_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _stretches(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of all elements of the stretches that begin at ``first``, one stretch after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class WordEncoder:
    """Token ids of texts, for tokenizers that never join what white space separates.

    Words recur, so each is encoded once and looked up from then on. When there are too many, the half that was
    used most is kept. A comma or full stop after a word is one of its own if the tokenizer splits there. New words are encoded many at a time. Where one ends follows from the lengths of its tokens
    or, if those don't add up, from a control character between the words whose id tells them apart.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.first, self.size, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        mark = self._plain([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.apart = "".join(c for c in ",." if self._splits(c))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = self.tokenizer.get_vocab()
        self.letters = np.zeros(max(tokens.values(), default=0) + 1, np.int64)
        self.letters[list(tokens.values())] = [len(t.removesuffix(suffix)) for t in tokens]

    def _splits(self, sign: str) -> bool:
        """Whether the tokenizer takes a word and a sign after it as if there were a space between them."""
        split = self.tokenizer.pre_tokenizer
        return split is not None and [t for t, _ in split.pre_tokenize_str(f"word{sign}")] == ["word", sign] and (
            self._plain([f"word{sign}"]) == self._plain([f"word {sign}"]))

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        kept = np.argsort(-self.uses, kind="stable")[:CACHE_WORDS // 2]
        words = list(self.place)
        self.place = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.ids = self.ids[_stretches(self.first[kept], self.size[kept])]
        self.size, self.uses = self.size[kept], self.uses[kept] // 2
        self.first = np.cumsum(self.size) - self.size

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without the mark, one after the other, and how many each has."""
        text = " ".join(words)
        if text.isascii():  # other letters may change their length
            found = np.array(self._plain([text])[0], np.uint32)
            letters, ends = self.letters[found], np.cumsum([len(w) for w in words])
            reached = np.cumsum(letters)
            if letters.all() and letters.sum() == ends[-1] > 0:
                last = np.searchsorted(reached, ends)
                if (reached[last] == ends).all():
                    return found, np.diff(last, prepend=-1)
        found = np.array(self._plain([f" {MARK} ".join([*words, ""])])[0], np.uint32)
        return found[found != self.mark], np.diff(np.flatnonzero(found == self.mark), prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.mark is None or MARK in w]
        together = words if not alone else [w for w in words if self.mark is not None and MARK not in w]
        together = sorted(together, key=str.isascii)
        ascii_from = len(together) - sum(map(str.isascii, together))
        self.place.update(zip(chain(together, alone), range(len(self.place), len(self.place) + len(words))))
        ids, sizes = [self.ids], [self.size]
        for at in chain(range(0, ascii_from, 100), range(ascii_from, len(together), 100)):
            found, size = self._together(together[at:min(at + 100, ascii_from if at < ascii_from else len(together))])
            ids.append(found)
            sizes.append(size)
        for own in self._plain(alone):
            ids.append(np.array(own, np.uint32))
            sizes.append(np.array([len(own)]))
        self.ids, self.size = np.concatenate(ids), np.concatenate(sizes)
        self.first = np.cumsum(self.size) - self.size
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, _UNUSUAL_SPACE)
        column = pc.if_else(whole, "", column)
        if self.apart:
            column = pc.replace_substring_regex(column, rf"([A-Za-z])([{self.apart}])(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(column)
        found = words.flatten().dictionary_encode()
        distinct, word = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        if len(self.place) > CACHE_WORDS:
            self._forget()
        known = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(known < 0)
        if len(missing):
            new = [distinct[i] for i in missing.tolist()]
            self._learn(new)
            known[missing] = [self.place[w] for w in new]
        self.uses[known] += np.bincount(word, minlength=len(distinct))
        at = known[word]
        size = self.size[at]
        ends = np.append(0, np.cumsum(size))[np.cumsum(words.value_lengths().to_numpy())]
        ids = np.split(self.ids[_stretches(self.first[at], size)], ends[:-1])
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        for row, own in zip(rows, self._plain([texts[r] for r in rows])):
            ids[row] = np.array(own, np.uint32)
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with its words for the next tasks of a worker."""
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` (packed 32-bit integers) with the end id, and their number ``n``.

    ``tokenizer`` is the path of a tokenizer file that all executors have. Null texts are empty.
    """
    on_workers(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for block in text_blocks(batches, BLOCK_BYTES):
            part = block.rows
            ids = [np.append(i, np.uint32(END_ID)) for i in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([len(i) for i in ids], pa.int64())], names=["doc_id", "source", "ids", "n"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, ids binary, n long"
    )


def given(tokens: np.ndarray, queues: list[int]) -> list[np.ndarray]:
    """How much each queue has given once ``tokens`` are placed: whole numbers that never fall.

    ``queues`` are the queues' total tokens. Each takes its share of what those before it
    left, rounded down, and the last the rest, so that nothing is lost or counted twice.
    """
    left, rest, out = tokens, sum(queues), []
    for total in queues:
        own = left * total // max(rest, 1)
        out.append(own)
        left, rest = left - own, rest - total
    return out


class Turns(NamedTuple):
    """How small sources take turns: a tree whose nodes each merge two streams of tokens into one.

    Sources are the first nodes. Node i is merged into ``parent[i]`` (the root has -1) with a
    stream of ``other[i]`` tokens, in ``rounds[i]`` rounds; in each, the one that is ``ahead``
    gives its share first.
    """

    size: np.ndarray
    other: np.ndarray
    parent: np.ndarray
    rounds: np.ndarray
    ahead: np.ndarray


def take_turns(sizes: list[int]) -> Turns:
    """Merge the two smallest streams until one is left; the smaller gives ``TURN`` tokens or more at a time."""
    size, other, parent, rounds = list(sizes), [0] * len(sizes), [-1] * len(sizes), [1] * len(sizes)
    ahead = [True] * len(sizes)
    waiting = [(n, i) for i, n in enumerate(sizes)]
    heapq.heapify(waiting)
    while len(waiting) > 1:
        (less, i), (more, j) = heapq.heappop(waiting), heapq.heappop(waiting)
        for child, beside in ((i, more), (j, less)):
            other[child], parent[child], ahead[child] = beside, len(size), child == i
            rounds[child] = min(max(less // TURN, 1), 1 << 31)  # products of two rounds must fit into 64 bits
        heapq.heappush(waiting, (less + more, len(size)))
        for column, value in ((size, less + more), (other, 0), (parent, -1), (rounds, 1), (ahead, True)):
            column.append(value)
    return Turns(*(np.array(c, t) for c, t in zip((size, other, parent, rounds, ahead), (np.int64,) * 4 + (bool,))))


def _after(rounds: np.ndarray, size: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Tokens that streams of ``size`` have given after some of their ``of`` rounds."""
    return rounds * (size // of) + rounds * (size % of) // of


def in_turn(turns: Turns, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where stretches of small sources come in their common queue.

    A stretch is cut where others have their turn. Returns for each part the stretch it is
    from, its start there, its place in the queue and its length.
    """
    row, inside, node = np.arange(len(source)), np.zeros(len(source), np.int64), source
    done: list[tuple[np.ndarray, ...]] = []
    while len(row):
        top = turns.parent[node] < 0
        done.append((row[top], inside[top], start[top], length[top]))
        row, inside, node, start, length = (c[~top] for c in (row, inside, node, start, length))
        size, of = turns.size[node], turns.rounds[node]

        def round_of(token: np.ndarray) -> np.ndarray:
            guess = np.clip((token / (size / of)).astype(np.int64), 0, of - 1)
            guess -= _after(guess, size, of) > token
            return guess + (_after(guess + 1, size, of) <= token)

        first = round_of(start)
        count = round_of(start + length - 1) - first + 1
        part = np.repeat(np.arange(len(row)), count)
        turn = first[part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
        size, of, other, own = size[part], of[part], turns.other[node][part], node[part]
        begin = np.maximum(start[part], _after(turn, size, of))
        end = np.minimum((start + length)[part], _after(turn + 1, size, of))
        row, inside = row[part], inside[part] + begin - start[part]
        start, length = begin + _after(turn + ~turns.ahead[own], other, of), end - begin
        node = turns.parent[own]
    return tuple(np.concatenate(c) for c in zip(*done)) if done else (row, inside, start, length)


def pack(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """Place every token of ``tokens``, as :func:`tokenize` returns them, in a window.

    One row per piece of a document: ``start`` and ``length`` in its document, a checksum
    of its ids, ``doc_tokens``, the window ``sequence_id`` and the ``offset`` there. All windows are full
    but the last. A null source counts as the empty name; an empty table gives no rows. The
    totals of all sources must fit into the memory of a task.
    """
    named = tokens.select("doc_id", "ids", "n", F.coalesce("source", F.lit("")).alias("source"))
    totals = sorted(((r["n"], r["source"]) for r in named.groupBy("source").agg(F.sum("n").alias("n")).collect()), reverse=True)
    everything = sum(n for n, _ in totals)
    large = sum(n * LEAST_SHARE >= everything for n, _ in totals)
    rest = sum(n for n, _ in totals[large:])
    while large and 0 < rest * LEAST_SHARE < everything:
        large -= 1
        rest += totals[large][0]
    queues = [*(n for n, _ in totals[:large]), rest]
    turns = take_turns([n for n, _ in totals[large:]])
    slices = lambda n: min(SLICES, n * LEAST_SHARE * SLICES // max(everything, 1) + 1)
    numbers = tokens.sparkSession.createDataFrame(
        [(source, i, slices(n)) for i, (n, source) in enumerate(totals)], "source string, number int, slices int"
    )
    queued = with_offsets(named.join(F.broadcast(numbers), "source").drop("source"), "number", "doc_id", "n", "before", F.col("slices"))
    return queued.select("doc_id", "ids", "n", "number", "before").mapInArrow(
        lambda batches: (_pieces(part, queues, turns, window) for b in batches for part in _parts(b)), PIECES
    )


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, 1000):
        yield batch.slice(first, 1000)


def _pieces(batch: pa.RecordBatch, queues: list[int], turns: Turns, window: int) -> pa.RecordBatch:
    total = sum(queues)
    whole = object if total * total >= 1 << 62 else np.int64  # products must stay exact
    column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "n", "number", "before")}
    small = np.flatnonzero(column["number"] >= len(queues) - 1)
    own = np.flatnonzero(column["number"] < len(queues) - 1)
    part, inside, place, size = in_turn(turns, column["number"][small] - len(queues) + 1, column["before"][small], column["n"][small])
    row = np.append(own, small[part])
    skipped = np.append(np.zeros(len(own), np.int64), inside)
    queue = np.append(column["number"][own], np.full(len(part), len(queues) - 1))
    before, n = np.append(column["before"][own], place), np.append(column["n"][own], size)

    def progress(windows: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that queue ``of`` and those ahead of it have given before a window."""
        done = np.stack(given(np.minimum(windows.astype(whole) * window, total), queues)).astype(np.int64)
        ahead = np.cumsum(done, axis=0) - done
        row = np.arange(len(of))
        return done[of, row], ahead[of, row]

    def window_of(token: np.ndarray) -> np.ndarray:
        """The window that a token of each stretch's queue falls into."""
        low, high = np.zeros(len(token), np.int64), np.full(len(token), -(-total // window), np.int64)
        while (high - low > 1).any():
            middle = (low + high) // 2
            reached = progress(middle, queue)[0] <= token
            low, high = np.where(reached, middle, low), np.where(reached, high, middle)
        return low

    first = window_of(before)
    count = window_of(before + n - 1) - first + 1
    doc = np.repeat(np.arange(len(n)), count)
    sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    begin, ahead = progress(sequence, queue[doc])
    end, ahead_later = progress(sequence + 1, queue[doc])
    start = np.maximum(begin, before[doc])
    length = np.minimum(end, before[doc] + n[doc]) - start
    used = length > 0
    doc, sequence, length, start = doc[used], sequence[used], length[used], start[used]
    offset = (ahead_later - ahead)[used] + start - begin[used]
    start += skipped[doc] - before[doc]
    doc = row[doc]
    ids = batch.column("ids").to_pylist()
    checks = [zlib.crc32(memoryview(ids[d])[4 * s:4 * (s + k)]) for d, s, k in zip(doc.tolist(), start.tolist(), length.tolist())]
    columns = [column["doc_id"][doc], start, length, np.array(checks, np.int64), column["n"][doc], sequence, offset]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack documents with a unique ``doc_id``, a ``source`` and a ``text``.

    ``tokenizer`` is the path of a tokenizer file, by default one in the tokenizer folder.
    """
    return pack(stored_step(tokenize(docs, tokenizer or tokenizer_file(TOKENIZER)), "tokens"))


def packing_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; see :func:`pack` for the columns."""
    return pack_documents(documents(spark, data_dir), tokenizer)
