"""Sums over all paths equal those of plain enumeration, and learning helps on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import hidden_markov as hm
from panelspark.session import stored_step


def small_model(states=3, buckets=5):
    rng = np.random.default_rng(3)
    share = lambda *size: (x := rng.random(size)) / x.sum(axis=-1, keepdims=True)
    return hm.Model(share(states), share(states, states), rng.random((states, buckets)) * 2)


def plain_paths(model, text):
    """Total over all paths, and expected first states, moves and words, by listing every path."""
    k, width = model.lift.shape
    total, start, moves, words = 0.0, np.zeros(k), np.zeros((k, k)), np.zeros((k, width))
    for path in product(range(k), repeat=len(text) + 1):
        p = model.start[path[0]] * math.prod(model.move[a, b] * model.lift[b, w] for a, b, w in zip(path, path[1:], text))
        total += p
        start[path[0]] += p
        for a, b, w in zip(path, path[1:], text):
            moves[a, b] += p
            words[b, w] += p
    return total, start / total, moves / total, words / total


def test_paths_equal_enumeration(monkeypatch):
    monkeypatch.setattr(hm, "STRETCH", 3)
    model, texts = small_model(), [[0, 1, 4, 2, 2, 3, 1], [4], [1, 1, 0], [2, 0, 3, 3]]
    paths = hm.Paths(model, np.concatenate(texts), np.array([len(t) for t in texts]))
    plain = [plain_paths(model, t) for t in texts]
    assert np.allclose(paths.log_total(), [math.log(p[0]) for p in plain])
    for got, want in zip(paths.expected(), zip(*[p[1:] for p in plain])):
        assert np.allclose(got, sum(want))


def test_long_text_equals_recursion():
    model, text = small_model(), np.random.default_rng(4).integers(0, 5, 5000)
    state, total = model.start, 0.0
    for word in text:
        state = (state @ model.move) * model.lift[:, word]
        total, state = total + math.log(state.sum()), state / state.sum()
    assert hm.Paths(model, text, np.array([5000])).log_total() == pytest.approx([total])


def test_report_counts_words_and_beats_counts_alone(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    words = {i: [*(w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t)), None] for i, t in docs.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in docs}
    count = Counter(w for i, own in words.items() if not held_out[i] for w in own)
    total = sum(count.values())
    rows = hm.score_report(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_probabilities_add_up_and_rounds_raise_them(spark, make_docs):
    docs = make_docs([t for i in range(60) for t in (f"red green blue red {i % 7}", f"one two three two {i % 5}")]).select(
        "doc_id", "text", F.lit(False).alias("held_out"))
    blocks = stored_step(docs.mapInArrow(hm._encode, hm._ENCODED), "encoded-texts")
    counts, corpus = hm.count_words(blocks)
    share = {r["word"]: corpus.probability(r["count"]) for r in counts.collect()}
    model, scores = hm.first_model(corpus), []
    for _ in range(4):
        by_word = model.lift[:, hm.bucket_of(np.array(list(share)))] @ np.array(list(share.values()))
        assert np.allclose(by_word + corpus.probability(0), 1)
        scores.append(sum(hm.Paths(model, hm.bucket_of(b.words)[b.codes], b.sizes).log_total().sum()
                          for b in hm._blocks(blocks.select("ids", "sizes", "held_out", "codes", "words").toArrow().to_batches())))
        model = hm.improve(blocks, corpus, model)
    assert scores == sorted(scores) and scores[-1] > scores[0] + 10


def test_odd_texts(spark, make_docs):
    docs = make_docs([None, "", " \n", "a", "A", "new words", "b " * 50_000])
    rows = {r.doc_id: r for r in hm.score_texts(docs, F.col("doc_id") == 5, rounds=2).collect()}
    assert [rows[i].n_tokens for i in range(7)] == [1, 1, 1, 2, 2, 3, 50_001] and rows[5].n_known == 1
    assert rows[3].score == pytest.approx(rows[4].score) and all(math.isfinite(r.score) and r.score <= 0 for r in rows.values())
    assert hm.score_texts(docs.limit(0), F.lit(False)).count() == 0
    nothing = hm.score_texts(docs, F.lit(True)).collect()
    assert all(r.train_tokens == 0 and r.score == pytest.approx(0, abs=1e-9) for r in nothing)
