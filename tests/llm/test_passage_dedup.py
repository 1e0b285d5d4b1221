"""Repeated word passages against a direct search."""

from __future__ import annotations

import hashlib
import random
import re

from panelspark.llm import passage_dedup as pd


def kept_words(texts: list[str | None]) -> list[tuple[int, int, str]]:
    first, words = {}, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, own in enumerate(words):
        for p in range(len(own) - pd.WINDOW + 1):
            first.setdefault(tuple(own[p:p + pd.WINDOW]), i)
    out = []
    for i, own in enumerate(words):
        gone = set()
        for p in range(len(own) - pd.WINDOW + 1):
            if first[tuple(own[p:p + pd.WINDOW])] < i:
                gone.update(range(p, p + pd.WINDOW))
        left = " ".join(w for p, w in enumerate(own) if p not in gone)
        out.append((len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, edited copies, shared passages and periodic runs."""
    rng = random.Random(8)
    prose = lambda n: [rng.choice("one two três 四 five. six seven".split(" ")) for _ in range(n)]
    passage, page = prose(70), prose(400)
    texts = [None, "", "  ", "a " * 300, "a b " * 100, "a " * 200, " ".join(page), "\t".join(page)]
    for _ in range(30):
        edited = list(page)
        edited[rng.randrange(400)] = "new"
        texts.append("\n".join(edited))
        texts.append(" ".join(prose(rng.randint(0, 60)) + passage[rng.randint(0, 30):] + prose(20) + passage))
        texts.append(" ".join(page[rng.randint(0, 200):rng.randint(210, 400)]))
    return texts


def report(spark, folder):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in pd.repeated_passage_report(spark, folder).collect()}


def test_report_equals_a_direct_search(spark, make_docs, tmp_path):
    texts = made_up_texts()
    make_docs(texts).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert report(spark, str(tmp_path)) == dict(enumerate(kept_words(texts)))


def test_report_on_sample_tables(spark, odd_dir):
    docs = sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    expected = kept_words([d.text for d in docs])
    assert report(spark, odd_dir) == {d.doc_id: e for d, e in zip(docs, expected)}


def test_empty_table(make_docs):
    assert pd.repeated_passages(make_docs(["a"]).limit(0)).count() == 0
