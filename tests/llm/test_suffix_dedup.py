"""Repeated byte strings against a direct search, and the merge against a plain sort."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from panelspark.llm import suffix_dedup as sd


def removed_by_search(texts: list[str | None], size: int = sd.WINDOW) -> list[list[bool]]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            window = data[i:i + size]
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out.append(gone)
    return out


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, edited copies, shared passages and periodic runs."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, page = prose(40), prose(300)
    texts = [None, "", "a", "x" * 450, "ab" * 200, page, page, page[:700] + "!" + page[701:], passage + passage]
    texts += [prose(rng.randint(1, 60)) + " " + passage + prose(20) for _ in range(30)]
    texts += [page[rng.randint(0, 500):rng.randint(600, 1400)] for _ in range(30)]
    return texts + ["y" * 100, "y" * 99, "y" * 100, prose(3000)]


@pytest.mark.parametrize("parts", ["3", "8"])
def test_spans_equal_a_direct_search(spark, make_docs, parts, monkeypatch):
    texts = made_up_texts()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        docs = make_docs(texts).repartition(5)
        rows = {r.doc_id: r.cuts for r in sd.cut_spans(docs, sd.repeated_spans(docs)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, gone in enumerate(removed_by_search(texts)):
        keep, _ = sd.kept_mask(len(gone), rows[i])
        assert keep.tolist() == [not g for g in gone], i


def test_slices_share_out_all_stretches(make_docs):
    """What is exchanged at once is a part of the stretches, and no stretch is lost or found twice."""
    batch = make_docs(made_up_texts()).toArrow().combine_chunks().to_batches()
    rows = lambda found: [tuple(r.values()) for b in found for r in b.to_pylist()]
    slices = [rows(sd._stretches_of(i)(batch)) for i in range(sd.SLICES)]
    everything = rows(sd._stretches(batch))
    assert sorted(map(str, sum(slices, []))) == sorted(map(str, everything))
    assert max(map(len, slices)) < 0.6 * len(everything)


def test_report_on_sample_tables(spark, odd_dir):
    rows = sd.repeated_byte_report(spark, odd_dir).collect()
    docs = sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(docs)
    found = {r.doc_id: r for r in rows}
    for doc, gone in zip(docs, removed_by_search([d.text for d in docs])):
        data = (doc.text or "").encode()
        left = bytes(b for b, g in zip(data, gone) if not g)
        row = found[doc.doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone))
        assert row.n_spans == sum(g and not p for g, p in zip(gone, [False, *gone]))
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("runs", [1, 2, 5, 8])
def test_merge_equals_a_sort(runs):
    rng = np.random.default_rng(runs)
    keys, shared, sizes = [], [], []
    for _ in range(runs):
        rows = np.unique(rng.integers(0, 3, (400, sd.KEY_WORDS)).astype(np.uint64) * (rng.random(sd.KEY_WORDS) < 0.5), axis=0)
        same = np.append((rows[1:] == rows[:-1]), np.zeros((1, sd.KEY_WORDS), bool), axis=0)
        keys.append(rows.astype(np.uint64))
        shared.append(np.append(0, np.argmin(same[:-1], axis=1)).astype(np.int8))
        sizes.append(len(rows))
    together = np.concatenate(keys)
    order, common = sd.merge_runs(together, np.concatenate(shared), sizes)
    out = [tuple(r) for r in together[order].tolist()]
    assert out == sorted(map(tuple, together.tolist()))
    for i in range(1, len(out)):
        if common[i]:
            assert out[i][:common[i]] == out[i - 1][:common[i]]
        assert (common[i] == sd.KEY_WORDS) == (out[i] == out[i - 1])


def test_front_coding_round_trip():
    rows = np.unique(np.random.default_rng(1).integers(0, 2, (300, sd.KEY_WORDS)).astype(np.uint64), axis=0)
    same = rows[1:] == rows[:-1]
    shared = np.append(0, np.argmin(same, axis=1)).astype(np.int8)
    tails = rows[np.arange(sd.KEY_WORDS) >= shared[:, None]]
    assert (sd._decode_run(shared, tails) == rows).all()


def test_cleaned_documents(spark, make_docs):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=150)).strip() + "."
    docs = make_docs(["é" + passage, "ü" + passage + "ß tail", passage, None, ""])
    out = {r.doc_id: r for r in sd.remove_repeated_text(docs).collect()}
    assert set(out) == {0, 1, 3, 4} and out[1].text == "üß tail" and out[1].n_chars == 7
    assert out[0].text == "é" + passage and out[3].text is None
    assert sd.remove_repeated_text(docs.limit(0)).count() == 0
