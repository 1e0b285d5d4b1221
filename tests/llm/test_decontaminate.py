"""Copies and rewordings of benchmark items are found, other texts left alone."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import decontaminate as dc


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=20), st.lists(st.integers(0, 5), max_size=30))
def test_common_words_equal_the_full_table(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert dc.common_words(np.array(a), np.array(b, int)) == table[-1, -1]


def test_copies_and_rewordings(spark, make_docs):
    """Made-up items; a rewording drops or changes every sixth word."""
    rng = random.Random(6)
    prose = lambda n: [rng.choice("ka lo mi nu re".split()) + rng.choice("ba do fi gu".split()) * rng.randint(0, 2) for _ in range(n)]
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choice([rng.choice(words), *prose(1)]) for _ in range(rng.randint(20, 50))) + ". So it is." for _ in range(20)]
    reworded = [" ".join(w if i % 6 else "other" for i, w in enumerate(t.split())) for t in items]
    held = [" ".join(prose(rng.randint(0, 200))) + " " + t.upper() + "\n" + " ".join(prose(90)) for t in items + reworded]
    docs = make_docs([*held, *(" ".join(prose(300)) for _ in range(60)), None, "", items[3]])
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (None, "x"), (99, "so it is")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, benchmark).collect()}
    short = {(i, 99) for i, t in enumerate([*held, *[""] * 62, items[3]]) if "so it is" in t.lower().replace(".", " ")}
    assert found == {*((i, i % 20) for i in range(40)), (102, 3)} | short and len(short) > 20
    assert dc.drop_leaks(docs, benchmark).count() == 62
    assert dc.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert dc.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_and_long_items_amid_words_of_other_items(spark, make_docs):
    """Made-up items of 9 to 160 words; every sixth word of a rewording is another word of the benchmark."""
    rng = random.Random(8)
    prose = lambda n: rng.choices([f"w{i}" for i in range(900)], [1 / (i + 5) for i in range(900)], k=n)
    items = [prose(n) for n in [9, 10, 12, 16, 30, 60, 160] * 6]
    reworded = [[prose(1)[0] if i % 6 == 5 else w for i, w in enumerate(t)] for t in items]
    docs = make_docs([" ".join([*prose(rng.randint(0, 200)), *t, *prose(150)]) for t in items + reworded])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, benchmark).collect()}
    assert {(i, i % len(items)) for i in range(2 * len(items)) if i < len(items) or len(items[i % len(items)]) > 12} <= found
    assert len(found) <= 2 * len(items) + 8


def test_short_items_need_all_words_and_the_answer(spark, make_docs):
    """Made-up questions of fewer words than a rewording can be told by."""
    docs = make_docs(["ab. Who won the cup? Red Team, they say", "who won the cup is not known", "who has won the red team cup", "Why? So."])
    benchmark = spark.createDataFrame([(1, "Who won the cup?", "red team"), (2, "Why?", "so"), (3, "?", "red")], "item_id long, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, benchmark).collect()} == {(0, 1), (3, 2)}


def test_sample_tables(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in dc.leak_report(spark, sf001).collect()}
    assert verbatim and verbatim <= found and len(found - verbatim) <= 2
