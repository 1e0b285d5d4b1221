"""URL parts and rules against plain Python, and the verdicts where no rule fits."""

from __future__ import annotations

import re

from panelspark.llm import url_filter as uf


def plain(url: str | None) -> tuple[str, str, str | None, str | None]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in uf.DEFAULT_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


ODD = [None, "", "x", "http://", "http://A.ORG", "http://A.ORG/", "https://org/x?a=b://c", "a://b/://c", "http://x.example.org/en/12#q",
       "http://x.example.org?x=/es/", "http://net/\nb?c", "http://É.com/fr/É", "http://notorg/", "x" * 5000 + "://a.com/de/", "http://a.com/de/"]


def test_parts_rules_and_verdicts(spark, odd_dir):
    pages = spark.createDataFrame([(10**6 + i, u) for i, u in enumerate(ODD)], "page_id long, url string")
    pages = pages.unionByName(spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url"))
    rows = uf.judge_urls(pages).collect()
    urls = dict(map(tuple, pages.collect()))
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})


def test_trees_follow_the_spelling(spark):
    """Made-up hosts: blocked examples have long digit runs, allowed ones don't."""
    rules = [uf.Rule("block", "bad", "/"), uf.Rule("allow", "good", "/")]
    rows = [(i, f"http://s{i}.bad/{i * 7919:09d}{i:09d}") for i in range(200)] + [(1000 + i, f"http://s.good/about-us/{chr(97 + i % 26)}") for i in range(200)]
    rows += [(5000, "http://a.net/123456789012345678"), (5001, "http://a.net/about-them/x")]
    found = {r.page_id: r.verdict for r in uf.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[5000] == "block" and found[5001] == "allow"


def test_trees_learn_what_holds_for_other_hosts(spark):
    """Made-up URLs, each on a host of its own. Digits tell the verdict in nine of ten examples, the host's suffix in none.

    The endings have the same letters, so that length and entropy don't give them away.
    """
    digits, words = (lambda i: f"{i * 7919:09d}{i:09d}"), (lambda i: f"about-us/{chr(97 + i % 26)}")
    rules = [uf.Rule("block", "abc", "/"), uf.Rule("allow", "bca", "/")]
    rows = [(i, f"http://s{i}.abc/{(words if i % 10 == 0 else digits)(i)}") for i in range(400)]
    rows += [(1000 + i, f"http://s{i}.bca/{(digits if i % 10 == 0 else words)(i)}") for i in range(400)]
    rows += [(5000 + i, f"http://s{i}.cab/{(digits if i % 2 else words)(i)}") for i in range(200)]
    verdicts = {r.page_id: r.verdict for r in uf.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    right = sum(verdicts[5000 + i] == ("block" if i % 2 else "allow") for i in range(200))
    assert right >= 190


def test_one_kind_of_example_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.com/de/"), (2, "http://a.net/")], "page_id long, url string")
    assert {r.verdict for r in uf.judge_urls(pages).collect()} == {"block"}
    assert [r.verdict for r in uf.judge_urls(pages.where("page_id = 2")).collect()] == ["allow"]
    assert uf.judge_urls(pages.limit(0)).count() == 0
