"""Scores against an enumeration of segmentations, and accuracy on texts not learned from."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from panelspark.llm import language as lg


def small_model():
    pieces = lg.Pieces.of([b"a", b"b", b"ab", b"aba", b"ba"])
    p = np.random.default_rng(1).random((len(pieces.hashes), 2))
    return lg.Model(pieces, ["x", "y"], np.log(p / p.sum(axis=0)))


def all_segmentations(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[word[:i], *rest] for i in range(1, len(word) + 1) for rest in all_segmentations(word[i:])]


def test_word_score_sums_every_segmentation():
    model = small_model()
    rows = {int(h): i for i, h in enumerate(model.pieces.hashes)}
    words = [b"ababab", b"a", b"bbaba", b"ababab"]
    for word, score in zip(words, lg.word_scores(words, model)):
        for language in range(2):
            total = 0.0
            for cut in all_segmentations(word):
                at = [rows.get(lg._hash_one(piece)) for piece in cut]
                if None not in at:
                    total += math.exp(sum(model.log_p[i, language] for i in at))
            assert score[language] == pytest.approx(math.log(total))


def test_expected_uses_cover_each_word():
    model, word = small_model(), b"abab"
    uses = lg._expected([word], np.array([[2.0, 0.0]]), model)
    lengths = {lg._hash_one(p): len(p) for p in (b"a", b"b", b"ab", b"aba", b"ba")}
    covered = sum(uses[i, 0] * lengths[int(h)] for i, h in enumerate(model.pieces.hashes))
    assert covered == pytest.approx(8) and uses[:, 1].sum() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_accuracy_on_held_out_documents(spark, sf001, vocabulary):
    rows = lg.language_report(spark, sf001, vocabulary)
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null")
    tested = rows.where("held_out").join(known, "doc_id").select("lang", "lang_pred").collect()
    assert len(tested) > 100 and sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert rows.count() == known.sparkSession.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows(spark, make_docs, vocabulary):
    train = make_docs(["the cat", None, "le chat", "x"], lang=["en", "en", "fr", None])
    model = lg.fit(train, lg.Pieces.read(vocabulary))
    assert model.languages == ["en", "fr"]
    docs = make_docs([None, "", "12 !?", "the", "chat " * 50_000, "é" * 2_000]).selectExpr("*", "1 as score", "2 as lang_pred")
    rows = {r.doc_id: r for r in lg.detect(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert rows[5].lang_pred in model.languages and all(0 <= r.score <= 1 for r in rows.values())
    assert lg.fit(make_docs(["a"], lang=[None]), lg.Pieces.read(vocabulary)) is None
    assert lg.detect(docs, None).where("lang_pred = 'und'").count() == 6


def test_numerals_are_not_letters(spark, make_docs, vocabulary):
    model = lg.fit(make_docs(["the cat", "le chat"], lang=["en", "fr"]), lg.Pieces.read(vocabulary))
    rows = {r.doc_id: r for r in lg.detect(make_docs(["½ ²", "Ⅷ ③", "½ the", "一"]), model).collect()}
    assert [(rows[i].lang_pred, rows[i].score) for i in range(2)] == [("und", 0), ("und", 0)]
    assert rows[2].lang_pred == "en" and rows[3].lang_pred != "und"


def test_own_columns_stay(spark, make_docs, vocabulary):
    docs = make_docs(["the cat", "12", None, "a dog"]).selectExpr("*", "0.25 AS score", "'mine' AS lang_pred")
    kept = lg.drop_unknown_language(docs, vocabulary)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, float(r.score), r.lang_pred) for r in kept.collect()) == [(0, 0.25, "mine"), (3, 0.25, "mine")]
