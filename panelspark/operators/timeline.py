"""Merge overlapping validity spells into periods in which nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.fundamentals import primary_links
from panelspark.operators.membership import OPEN_END

_NAME = "struct<namedt:date,comnam:string,shrcd:int,exchcd:int>"


def security_timeline(names: DataFrame, links: DataFrame, membership: DataFrame) -> DataFrame:
    """Name, share code, exchange, companies and indices of every security, one row per unbroken period.

    Every day on which a spell, primary link or membership starts or has just ended begins an
    elementary period. Each takes what covers it, of several names the latest, and
    equal neighbours are joined. A security has few spells, so each is compared with its own few
    periods only; repeated rows are dropped first. ``valid_to`` is NULL for a period without an end.
    """
    never = F.lit(OPEN_END).cast("date")

    def spells(table: DataFrame, first: str, last: str, **values: F.Column) -> DataFrame:
        columns = {"name": F.lit(None).cast(_NAME), "gvkey": F.lit(None).cast("string"), "indno": F.lit(None).cast("long")} | values
        return table.where(F.col("permno").isNotNull()).select(
            "permno", F.col(first).alias("_from"), F.date_add(F.coalesce(last, never), 1).alias("_until"),
            *[c.alias(n) for n, c in columns.items()],
        ).where("_from < _until").distinct()

    parts = spells(names, "namedt", "nameendt", name=F.struct("namedt", "comnam", "shrcd", "exchcd").cast(_NAME)).unionByName(
        spells(primary_links(links), "linkdt", "linkenddt", gvkey=F.col("gvkey"))
    ).unionByName(spells(membership, "mbrstartdt", "mbrenddt", indno=F.col("indno")))
    by_day = Window.partitionBy("permno").orderBy("valid_from")
    days = parts.select("permno", F.explode(F.array("_from", "_until")).alias("valid_from")).distinct()
    periods = days.withColumn("_next", F.lead("valid_from").over(by_day)).where("_next IS NOT NULL")
    covered = periods.join(parts, "permno").where("_from <= valid_from AND valid_from < _until").groupBy("permno", "valid_from", "_next").agg(
        F.max("name").alias("_name"), F.sort_array(F.collect_set("gvkey")).alias("gvkeys"), F.sort_array(F.collect_set("indno")).alias("indnos"),
    )
    values = ["comnam", "shrcd", "exchcd", "gvkeys", "indnos"]
    state = covered.select("permno", "valid_from", "_next", *[F.col(f"_name.{c}").alias(c) for c in values[:3]], *values[3:]).withColumn(
        "_state", F.struct(*values))
    goes_on = F.lag("_state").over(by_day).eqNullSafe(F.col("_state")) & (F.lag("_next").over(by_day) == F.col("valid_from"))
    runs = state.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_day))
    last = F.date_sub(F.max("_next"), 1)
    return runs.groupBy("permno", "_run").agg(
        F.min("valid_from").alias("valid_from"), F.when(last < never, last).alias("valid_to"), F.first("_state").alias("_state")
    ).select("permno", "valid_from", "valid_to", *[F.col(f"_state.{c}").alias(c) for c in values])
