"""Join two tables on similar names, without comparing every name with every other.

Names are alike by the three-letter strings that both have, over those that either has. Two
names that are alike enough must share one of their rarest strings: of a name's ``n`` strings,
ordered by rarity, one of the first ``n - ceil(least * n) + 1``. Only names that meet there and are of
similar length are compared, which finds the same pairs as comparing all.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that may share the names with one three-letter string.
SHARES = 8

#: Upper-case Latin letters with accents, and the letter below each.
_ACCENTED = {c: base for c in map(chr, range(0x80, 0x2130)) if c.isupper() and (base := unicodedata.normalize("NFD", c)[0]).isascii()}


def plain_name(name: Column) -> Column:
    """Upper case without accents; every run of other characters than A-Z and 0-9 is one blank, none at the ends."""
    upper = F.regexp_replace(F.upper(name), r"\p{M}", "")
    letters = F.translate(upper, "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.trim(F.regexp_replace(letters, "[^A-Z0-9]+", " "))


def trigrams(name: Column) -> Column:
    """Distinct three-character strings of a name; shorter names have none."""
    every = F.transform(F.sequence(F.lit(1), F.length(name) - 2), lambda i: F.substring(name, i, F.lit(3)))
    return F.when(F.length(name) >= 3, F.array_distinct(every)).otherwise(F.array())


def dealt(grams: DataFrame, share: Column) -> DataFrame:
    """Deal names to tasks by string and share, since a few short rows that meet in one task can make very many pairs."""
    tasks = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return grams.withColumn("_share", share).repartition(tasks, "gram", "_share")


def similar_names(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """``left_name``, ``right_name`` and ``score`` of all distinct names at least ``percent`` alike.

    Both tables have a ``name`` as :func:`plain_name` gives it; repeated and null names change nothing.
    """
    names = [t.select("name").where("name IS NOT NULL").distinct().withColumn("grams", trigrams(F.col("name"))) for t in (left, right)]
    each = [n.select("name", F.size("grams").alias("size"), F.explode("grams").alias("gram")) for n in names]
    # at most 37 ** 3 strings of letters, digits and blanks exist
    rarity = F.broadcast(each[0].unionByName(each[1]).groupBy("gram").agg(F.count(F.lit(1)).alias("uses")))
    needed = F.ceil(F.col("size") * percent / F.lit(100)).cast("int")

    def rarest(grams: DataFrame, side: str) -> DataFrame:
        ordered = grams.join(rarity, "gram").groupBy("name", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("_g"))
        first = F.slice("_g", F.lit(1), F.col("size") - needed + 1)
        return ordered.select(F.col("name").alias(f"{side}_name"), F.col("size").alias(f"_{side}"), F.explode(first).alias("_f")).select(
            f"{side}_name", f"_{side}", "_f.gram")

    ones = dealt(rarest(each[0], "left"), F.pmod(F.hash("left_name"), F.lit(SHARES)))
    others = dealt(rarest(each[1], "right"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    close = 100 * F.least("_left", "_right") >= percent * F.greatest("_left", "_right")
    met = ones.join(others, ["gram", "_share"]).where(close).select("left_name", "right_name", "_left", "_right").distinct()
    both = met.withColumn("_both", F.size(F.array_intersect(trigrams(F.col("left_name")), trigrams(F.col("right_name")))))
    either = F.col("_left") + F.col("_right") - F.col("_both")
    return both.where(100 * F.col("_both") >= percent * either).select("left_name", "right_name", (F.col("_both") / either).alias("score"))


def best_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str, percent: int = 70) -> DataFrame:
    """For every ``left_key`` all ``right_key`` with its greatest ``score``, by any of their names.

    Keys without a name that is at least ``percent`` alike are absent.
    """
    own = left.select(left_key, F.col("name").alias("left_name")).distinct()
    other = right.select(right_key, F.col("name").alias("right_name")).distinct()
    scores = similar_names(left, right, percent).join(own, "left_name").join(other, "right_name").groupBy(left_key, right_key).agg(
        F.max("score").alias("score"))
    best = scores.groupBy(left_key).agg(F.max("score").alias("score"))
    return scores.join(best, [left_key, "score"]).select(left_key, right_key, "score")
