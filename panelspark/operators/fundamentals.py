"""Company fundamentals, company-to-security links and the linked panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.membership import spell_covers

#: The standard annual reporting format: standardized data, consolidated, industrial.
STANDARD_FORMAT = {"datafmt": "STD", "consol": "C", "indfmt": "INDL"}
#: Summary figures, whatever their consolidation and industry format.
SUMMARY_FORMAT = {"datafmt": "SUMM_STD"}

#: Usable primary links: link type starting with L, primary flag C or P.
PRIMARY_LINK_FLAGS = ("C", "P")


def in_format(fundamentals: DataFrame, fmt: dict[str, str]) -> DataFrame:
    cond = None
    for k, v in fmt.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return fundamentals.where(cond)


def standard_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Standard-format rows, exact repeats once."""
    return in_format(fundamentals, STANDARD_FORMAT).dropDuplicates()


def primary_links(links: DataFrame) -> DataFrame:
    """Links whose type starts with L and whose primary flag is C or P; ``lpermno`` as ``permno``."""
    return links.where(
        (F.substring("linktype", 1, 1) == F.lit("L")) & F.col("linkprim").isin(*PRIMARY_LINK_FLAGS)
    ).select("gvkey", F.col("lpermno").alias("permno"), "linktype", "linkprim", "linkdt", "linkenddt")


def attach_links(panel: DataFrame, links: DataFrame) -> DataFrame:
    """Each panel row with every primary link valid on its date; unmatched rows once with NULLs."""
    l = primary_links(links).select(F.col("permno").alias("_l_permno"), "gvkey", "linkdt", "linkenddt")
    cond = (F.col("permno") == F.col("_l_permno")) & spell_covers(F.col("date"), F.col("linkdt"), F.col("linkenddt"))
    return panel.join(l, cond, "left").drop("_l_permno")


def latest_as_of(rows: DataFrame, facts: DataFrame, key: str, row_date: str, fact_date: str, fact_cols: Sequence[str]) -> DataFrame:
    """As-of join: each row gets the fact of the same key with the greatest date <= its date.

    Rows and facts are unioned, ordered per key by (date, facts first) and the last
    fact is carried forward with ``last(..., ignorenulls)``. One sort per key
    replaces a range join that would pair every row with every earlier fact. Rows
    travel through the union as a struct, so nothing has to be joined back.
    Rows with a NULL key skip the window and get NULL facts.
    """
    fact_struct = F.struct(F.col(fact_date).alias(fact_date), *[F.col(c) for c in fact_cols])
    row_struct = F.struct(*[F.col(c) for c in rows.columns])
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType
    row_type = rows.select(row_struct.alias("r")).schema["r"].dataType
    fact_part = facts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(fact_date).alias("_t"), F.lit(0).alias("_kind"),
        fact_struct.alias("_fact"), F.lit(None).cast(row_type).alias("_row"),
    )
    row_part = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(row_date).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(fact_type).alias("_fact"), row_struct.alias("_row"),
    )
    w = Window.partitionBy("_key").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = fact_part.unionByName(row_part).withColumn("_asof", F.last("_fact", ignorenulls=True).over(w))
    matched = carried.where(F.col("_kind") == 1).select(
        *[F.col(f"_row.{c}").alias(c) for c in rows.columns],
        *[F.col(f"_asof.{c}").alias(c) for c in (fact_date, *fact_cols)],
    )
    unkeyed = rows.where(F.col(key).isNull()).select(
        *rows.columns, *[F.lit(None).cast(fact_type[c].dataType).alias(c) for c in (fact_date, *fact_cols)]
    )
    return matched.unionByName(unkeyed)


def linked_fundamentals(panel: DataFrame, links: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Panel rows with their company's latest standard-format assets and liabilities."""
    pairs = attach_links(panel.select("permno", "date", "market_cap"), links)
    facts = standard_fundamentals(fundamentals).select("gvkey", "datadate", "at", "lt")
    out = latest_as_of(pairs, facts, "gvkey", "date", "datadate", ["at", "lt"])
    return out.select("permno", "date", "gvkey", "datadate", "at", "lt", "market_cap")


def fundamentals_with_prices(fundamentals: DataFrame, security_month: DataFrame) -> DataFrame:
    """Standard-format fundamentals beside the same month's price and shares (inner)."""
    f = standard_fundamentals(fundamentals).select("gvkey", "datadate", "tic", "conm", "at", "lt")
    return f.join(security_month.select("gvkey", "datadate", "prccm", "cshoq"), ["gvkey", "datadate"], "inner")


def by_tickers(spark: SparkSession, fundamentals: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Rows whose trimmed, upper-cased ticker is in ``tickers``, bound as a query parameter.

    The list travels as a bound array parameter, never as query text, so any
    characters in it are matched literally.
    """
    return spark.sql(
        "SELECT datadate, gvkey, tic FROM {f} "
        "WHERE array_contains(transform(:tickers, x -> upper(trim(x))), upper(trim(tic)))",
        args={"tickers": F.array(*[F.lit(t) for t in tickers])},
        f=fundamentals,
    )
