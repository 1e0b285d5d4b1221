"""Allow or block URLs by rules and, where none fits, by boosted trees on their spelling.

The URLs that a rule decides are the labelled examples. Gradient-boosted trees learn
from length, depth, digits, entropy, parameters and how the host's suffix fares, and
decide the rest. Everything is built-in column functions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct labelled URLs that the trees are fitted to, roughly, at any size of the table.
TRAIN_URLS = 20_000
#: Of a rare verdict, at least so many examples are taken, or all there are.
RARE_URLS = 2_000
TREES, DEPTH = 10, 3
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_urls", "suffix_blocked")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules by country-like host endings and language folders.
DEFAULT_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; of equal length, the longer host wins."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _spelling(urls: DataFrame) -> DataFrame:
    """What a URL looks like: the features that need no other URL."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    # n log n - sum(c log c) over the characters, each counted c times
    logs = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            (F.length(url) - F.length(F.replace(url, c, F.lit("")))) * F.log2(F.greatest(F.length(url) - F.length(F.replace(url, c, F.lit(""))), F.lit(1)))
        ),
    )
    return urls.withColumns({
        "length": size.cast("double"), "depth": count(F.col("path"), "/[^/]"), "digits": count(url, "[0-9]") / size,
        "entropy": F.log2(size) - logs / size, "parameters": count(url, "[?&][^=&#]+="), "labels": count(F.col("host"), "[^.]+"),
        "hyphens": count(F.col("host"), "-"), "_suffix": F.substring_index("host", ".", -2),
    })


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, train_urls: int = TRAIN_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page's ``url``.

    The verdict is the rule's where one fits and the trees' elsewhere. If the rules
    decide no URL of the table, the rest is allowed; if they give one verdict only, the
    rest gets that one. Repeated URLs are learned from once. Hosts fall into two halves, and an example
    is told how its host's suffix fares in the other half only, so it never sees its own verdict.
    """
    urls = pages.select("page_id", "url")
    host, path = url_parts(F.col("url"))
    urls = urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = _spelling(urls.withColumns({"rule": rule, "_known": verdict}))
    urls = urls.withColumn("_half", F.pmod(F.xxhash64("host"), F.lit(2)))
    blocked = (F.col("_known") == "block").cast("double")
    known = urls.select("url", "_suffix", "_half", "_known").distinct().groupBy("_suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"),
        *[F.struct(F.count(F.when(F.col("_half") == half, F.col("_known"))).alias("n"),
                   F.coalesce(F.sum(F.when(F.col("_half") == half, blocked)), F.lit(0.0)).alias("blocked")).alias(f"_in_{half}") for half in (0, 1)],
    )
    share_of = lambda n, bad: (bad + 1) / (n + 2)
    examples = urls.where("_known is not null").select("url", *FEATURES[:-2], "_suffix", "_half", blocked.alias("label")).distinct()
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    rows = urls.join(known, "_suffix", "left").withColumn(
        "suffix_blocked", share_of(F.col("_in_0.n") + F.col("_in_1.n"), F.col("_in_0.blocked") + F.col("_in_1.blocked")))
    if len(sizes) < 2:
        only = "block" if 1.0 in sizes else "allow"
        return rows.select("page_id", "host", "path", "rule", F.coalesce("_known", F.lit(only)).alias("verdict"))
    taken = {label: max(train_urls / sum(sizes.values()), RARE_URLS / size) for label, size in sizes.items()}
    share = F.when(F.col("label") == 1.0, taken[1.0]).otherwise(taken[0.0])
    other = F.when(F.col("_half") == 0, F.col("_in_1")).otherwise(F.col("_in_0"))
    chosen = examples.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30)).join(known, "_suffix").withColumn(
        "suffix_blocked", share_of(other["n"], other["blocked"]))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1
    ).fit(vectors.transform(chosen).select("_features", "label"))
    learned = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    return trees.transform(vectors.transform(rows)).select(
        "page_id", "host", "path", "rule", F.coalesce("_known", learned).alias("verdict")
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
