"""Packing places every token once and keeps the mixture; ids equal the tokenizer's own."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm import packing as pk


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(pk, "CACHE_WORDS", 50)
    texts = ["", " \n", "It's the ΣΑΣ's  café e ́x", "a\x1fb\xa0c　'S 12,3", "<|endoftext|> x<|startoftext|>y", "q" * 3000]
    texts += [" ".join(random.Random(i).choices(["ab", "Cd", "'ll", "é!", "9"], k=100)) for i in range(20)]
    encoder, whole = pk.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for first in range(0, len(texts), 3):
        for text, ids in zip(texts[first:first + 3], encoder.encode(texts[first:first + 3])):
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def check(rows, ids: dict[int, list[int]], window: int) -> None:
    total = sum(map(len, ids.values()))
    filled, pieces = {}, {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], np.uint32)
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts, sizes in ((pieces, {d: len(i) for d, i in ids.items()}),
                         (filled, {s: min(window, total - s * window) for s in range(-(-total // window))})):
        assert set(parts) == set(sizes)
        for key, own in parts.items():
            at = 0
            for start, length in sorted(own):
                assert start == at
                at += length
            assert at == sizes[key]


def test_words_that_are_kept_and_words_with_the_mark(tokenizer, monkeypatch):
    """Made-up words come back after others were forgotten; some hold the character that stands between new words."""
    monkeypatch.setattr(pk, "CACHE_WORDS", 40)
    encoder, whole = pk.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    rng = random.Random(3)
    for turn in range(30):
        texts = [" ".join(f"Wört{int(rng.expovariate(0.05))}'s" for _ in range(30)), "", f"a\x02 \x02 \x02b{turn} c", "don't 'tis ΑΣ, İx e\u0301"]
        assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert len(encoder.place) == len(encoder.size) == len(encoder.uses)


def test_new_words_are_encoded_once_and_with_nothing_between(tokenizer, monkeypatch):
    """Made-up words; only those with letters that may change their length need a mark."""
    encoder, whole, seen = pk.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer), []
    plain = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda texts: seen.extend(texts) or plain(texts))
    words = [f"Word{i}'s,<{i}" for i in range(150)]
    for texts in ([" ".join(words)], [" ".join(words[::-1]), "wörd word1's,<1"]):
        assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert sorted(w for t in seen for w in t.split() if t.isascii() and pk.MARK not in t) == sorted([*words, "word1's,<1"])
    assert [t.split() for t in seen if pk.MARK in t] == [["wörd", pk.MARK]]


def test_commas_and_full_stops_make_no_new_words(tokenizer):
    """Invented text in which signs follow words, other signs and each other."""
    encoder, whole = pk.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    texts = ["one two", "one, two. One,two one., two.. One.", "six,\x0btwo,\ttwo. 1, é. e\u0301, <|endoftext|>. it's. 's, a.\n"]
    assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert "one" in encoder.place and not {"one,", "two.", "One."} & set(encoder.place)


def test_report_on_sample_tables(spark, odd_dir, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    ids = {d.doc_id: [*whole.encode(d.text or "", add_special_tokens=False).ids, 1] for d in docs}
    check(pk.packing_report(spark, odd_dir, tokenizer).collect(), ids, pk.WINDOW)


def test_every_window_has_the_mixture(spark):
    rng, sizes = random.Random(4), {"a": 3000, "b": 1000, "c": 995, "d": 3, None: 2}
    rows, doc = [], 0
    for source, left in sizes.items():
        while left:
            n = min(left, rng.randint(1, 400))
            rows.append((doc, source, bytes(np.full(n, doc, np.uint32)), n))
            doc, left = doc + 1, left - n
    found = pk.pack(spark.createDataFrame(rows, "doc_id long, source string, ids binary, n long"), window=100).collect()
    check(found, {d: [d] * n for d, _, _, n in rows}, 100)
    of = {d: s for d, s, _, _ in rows}
    for sequence in range(50):
        assert abs(sum(r.length for r in found if r.sequence_id == sequence and of[r.doc_id] == "a") - 60) <= 1


def test_small_sources_keep_their_share(spark):
    """A hundred sources of about one percent, and some that are far smaller."""
    rng, rows = random.Random(9), []
    sizes = {f"s{i}": rng.randint(3800, 4200) for i in range(100)} | {"rare": 700, "tiny": 5}
    for source, left in sizes.items():
        while left:
            n = min(left, rng.randint(1, 900))
            rows.append((len(rows), source, bytes(np.full(n, len(rows), np.uint32)), n))
            left -= n
    found = pk.pack(spark.createDataFrame(rows, "doc_id long, source string, ids binary, n long")).collect()
    check(found, {d: [d] * n for d, _, _, n in rows}, pk.WINDOW)
    of, total = {d: s for d, s, _, _ in rows}, sum(sizes.values())
    given = {s: np.zeros(-(-total // pk.WINDOW), int) for s in sizes}
    for r in found:
        given[of[r.doc_id]][r.sequence_id] += r.length
    done = np.minimum(np.arange(1, -(-total // pk.WINDOW) + 1) * pk.WINDOW, total)
    for source, tokens in given.items():
        assert abs(np.cumsum(tokens) - done * sizes[source] / total).max() <= 2 * pk.TURN


def test_turns_fill_the_queue_without_gaps():
    for sizes in ([], [5], [1, 1], [70, 3], [640, 641, 9, 1000, 64, 128, 5000], [10**12, 3 * 10**12]):
        turns = pk.take_turns(sizes)
        source = np.arange(len(sizes))
        if sum(sizes) < 10**6:
            part, inside, place, length = pk.in_turn(turns, source, np.zeros(len(sizes), np.int64), np.array(sizes, np.int64))
            order = np.argsort(place)
            assert (place[order] == np.cumsum(length[order]) - length[order]).all() and length.sum() == sum(sizes)
            for i in source:
                mine = np.argsort(place[part == i])
                assert (inside[part == i][mine] == np.cumsum(length[part == i][mine]) - length[part == i][mine]).all()
        else:
            ends = pk.in_turn(turns, source, np.array(sizes) - 1, np.ones(len(sizes), np.int64))[2]
            assert ends.max() == sum(sizes) - 1


def test_given_is_exact_for_huge_totals():
    queues = [10**15, 3 * 10**14 + 1, 7]
    done = np.stack(pk.given(np.array([0, 1, 10**15, sum(queues) - 1, sum(queues)], object), queues))
    assert done.sum(axis=0).tolist() == [0, 1, 10**15, sum(queues) - 1, sum(queues)] and done[:, -1].tolist() == queues


def test_empty_table(make_docs, tokenizer):
    assert pk.pack_documents(make_docs(["a"]).limit(0), tokenizer).count() == 0
