"""Counts against plain Python, decoding against an enumeration, and accuracy on unseen labels."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np

from panelspark.llm import line_quality as lq


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, lines = find(text), text.split("\n")
    phrases = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(phrases)
    covered = {i + k for i, p in enumerate(phrases) if often[p] > 1 for k in range(8)}
    dup = sum(bool(find(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_report_on_sample_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in lq.line_quality_report(spark, odd_dir).collect()}
    assert len(rows) == len(docs)
    for d in docs:
        r, counts = rows[d.doc_id], plain_counts(d.text)
        assert tuple(r[1:6]) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) and not (r.kept and r.base_failed)


def test_verdicts_on_labels_not_learned_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    field = lq.fit(docs, labels.where("doc_id % 3 > 0"))
    unseen = lq.judge(docs, field).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in unseen if r.quality == 1]
    bad = [r.kept for r in unseen if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2, (np.mean(good), np.mean(bad), len(good), len(bad))


def test_rare_bad_documents_are_learned_from(spark, make_docs):
    """Made-up texts; eight of 4000 are bad."""
    bad = range(0, 4000, 500)
    docs = make_docs(["$$ ## || 1 2 3\n" * 9 if i in bad else f"The {i} words of a plain sentence stand here.\n" * 3 for i in range(4000)])
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(4000)], "doc_id long, quality int")
    assert lq.fit(docs, labels, train_docs=80).pairs.any()


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(3)
    field = lq.Field(rng.normal(size=(lq.FEATURES, 2)), rng.normal(size=(2, 2)) * 2)
    before = np.array([0, 5, 6, 6, 9, 16])
    features = rng.integers(0, lq.FEATURES, (16, 8))
    found = lq.decode(field, features, before)
    for a, b in zip(before[:-1], before[1:]):
        score = field.lines[features[a:b]].sum(axis=1)

        def total(labels):
            return sum(score[i, k] for i, k in enumerate(labels)) + sum(field.pairs[p] for p in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=b - a), key=total) if b > a else ()
        assert tuple(found[a:b]) == best


def test_odd_rows(spark, make_docs):
    docs = make_docs([None, "", "\n\n", "word " * 30, " ".join(map(str, range(100))), "\n".join(["a b"] * 30_000)])
    field = lq.fit(docs, spark.createDataFrame([(4, 1), (3, None)], "doc_id long, quality int"))
    rows = {r.doc_id: r for r in lq.judge(docs, field).collect()}
    assert [rows[i].kept for i in range(6)] == [False] * 4 + [True, False]
    assert tuple(rows[5][1:6]) == (60_000, 60_000, 0, 29_999, 60_000)
    assert lq.judge(docs.limit(0), field).count() == 0
