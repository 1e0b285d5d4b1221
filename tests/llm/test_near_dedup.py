"""Near-duplicate components against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from panelspark.llm import near_dedup as nd


def by_all_pairs(texts: list[str | None], words: int) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        size = min(words, len(own))
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def made_up_texts() -> list[str | None]:
    """Invented texts: chains of edited copies, exact copies, and short and empty ones."""
    rng = random.Random(2)
    prose = lambda n: [rng.choice("AbcdefghÉ") + str(rng.randint(0, 99)) for _ in range(n)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE TWO three", "a b c d", "a b c d", "a " * 50]
    for _ in range(4):
        page = prose(rng.randint(30, 200))
        texts += [" ".join(page), " ".join(page).upper()]
        for _ in range(25):  # each copy edits the one before, so that distant ones are linked through others only
            page = list(page)
            page[rng.randrange(len(page))] = "edit"
            texts.append("\t".join(page))
    return texts + [" ".join(prose(60)) for _ in range(20)]


@pytest.mark.parametrize("words", [4, 5])
def test_components_equal_all_pairs(make_docs, words):
    texts = made_up_texts()
    rows = nd.near_duplicates(make_docs(texts).repartition(4), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(by_all_pairs(texts, words)))


def test_copies_around_the_threshold_equal_all_pairs(make_docs):
    """Invented copies with so many edits of their own that only some are linked."""
    rng = random.Random(4)
    page = [f"w{i}" for i in range(150)]
    texts = []
    for copy in range(80):
        own = list(page[:rng.choice((150, 150, 60))])
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(len(own))] = f"edit{copy if copy % 3 else rng.randint(0, 3)}"
        texts.append(" ".join(own))
    rows = nd.near_duplicates(make_docs(texts).repartition(4), 5).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found == dict(enumerate(by_all_pairs(texts, 5))) and 2 < len({c for _, c in found.values()}) < 70


def test_few_copies_below_the_threshold_are_paired(make_docs, monkeypatch):
    """Invented copies of a page, each with three words of its own and without four others. Only the last two are linked."""
    rng = random.Random(5)
    page = [f"w{i}" for i in range(150)]
    texts = [" ".join(page)]
    for copy in range(200):
        at = rng.sample(range(150), 7)
        own = [f"own{copy}-{i}" if i in at[:3] else w for i, w in enumerate(page)]
        texts.append(" ".join(w for i, w in enumerate(own) if i not in at[3:]))
    texts.append(texts[-1] + " end")
    compared, links = [], nd._links
    monkeypatch.setattr(nd, "_links", lambda docs, signed, pairs, words: compared.append(pairs.count()) or links(docs, signed, pairs, words))
    rows = nd.near_duplicates(make_docs(texts).repartition(4), 4).collect()
    expected = by_all_pairs(texts, 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(expected)) and expected[-1][1] == expected[-2][1]
    assert len(compared) == 2 and compared[1] < len(texts) ** 2 / 20


def test_report_on_sample_tables(spark, odd_dir):
    docs = sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    expected = by_all_pairs([d.text for d in docs], 4)
    rows = {r.doc_id: r for r in nd.near_duplicate_report(spark, odd_dir).collect()}
    for d, (size, first) in zip(docs, expected):
        r = rows[d.doc_id]
        assert (r.n_shingles, r.component_id, r.kept) == (size, docs[first].doc_id, docs[first].doc_id == d.doc_id)


def test_only_needed_texts_are_exchanged(spark, make_docs, monkeypatch):
    """Also with a map so small that it lets most texts through."""
    docs = make_docs([f"w{i} a b c d" for i in range(400)])
    ids = spark.createDataFrame([(i,) for i in range(0, 400, 40)], "doc_id long")
    for rows in (nd.MAP_ROWS, 1):
        monkeypatch.setattr(nd, "MAP_ROWS", rows)
        sets = nd._sets_of(docs, ids, 5)
        assert sorted(r.doc_id for r in sets.collect()) == list(range(0, 400, 40))
        plan = sets._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("Join Inner, (doc_id") < plan.index("getbit"), "texts are left out before the join with the ids"


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 230)] + [(3, 229), (7, 7)]
    rows = nd.components(spark.createDataFrame(path + star, "a long, b long")).collect()
    found = dict(map(tuple, rows))
    assert all(found[i] == 100 for i in range(101, 161)) and all(found[i] == 3 for i in [5, *range(200, 230)])
    assert 7 not in found


def test_one_of_each_group_stays(make_docs):
    docs = make_docs(["a b c d e f", "A b c d e f", "x", None, ""])
    assert sorted(r.doc_id for r in nd.drop_near_duplicates(docs).collect()) == [0, 2, 3, 4]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0
