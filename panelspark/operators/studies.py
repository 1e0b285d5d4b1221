"""Studies on the security panel: size deciles, rolling betas and index events.

Work per security runs in windows by ``permno``, which has one row per month. Whole
cross-sections are ranked with running totals, which spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import month_number
from panelspark.operators.indices import value_weighted_return, with_lagged_cap
from panelspark.operators.membership import OPEN_END
from panelspark.operators.ordered import running_totals

#: Exchange codes whose securities are sorted by size.
SORTED_EXCHANGES = (1, 2, 3)


def size_deciles(panel: DataFrame, groups: int = 10) -> DataFrame:
    """``permno``, ``year`` and ``decile``, from 1 for the smallest caps of the previous December.

    Only rows of the main exchanges with a positive ``market_cap`` are sorted; equal caps
    are ordered by ``permno``.
    """
    december = panel.where(
        (F.month("date") == 12) & F.col("exchcd").isin(*SORTED_EXCHANGES) & (F.col("market_cap") > 0)
    ).select("permno", (F.year("date") + 1).alias("year"), "market_cap")
    ranked = running_totals(december, ["year"], ["market_cap", "permno"], {"n": F.lit(1)})
    place = F.floor(F.lit(groups) * (F.col("_cum_n") - 1) / F.col("_tot_n"))
    return ranked.select("permno", "year", (place + 1).cast("int").alias("decile"))


def size_decile_indices(panel: DataFrame) -> DataFrame:
    """Value-weighted returns, total cap and count per decile and date.

    A security keeps its decile for a year. Its weight is its cap in the month before,
    in whatever decile it was then.
    """
    placed = with_lagged_cap(panel).withColumn("year", F.year("date")).join(size_deciles(panel), ["permno", "year"])
    return placed.groupBy("decile", "date").agg(
        F.count(F.lit(1)).alias("n_securities"), value_weighted_return("ret").alias("vwretd"),
        value_weighted_return("retx").alias("vwretx"), F.sum("cap").alias("totval"),
    )


def rolling_beta(panel: DataFrame, market: DataFrame, months: int = 60, least: int = 24) -> DataFrame:
    """Least-squares line of each security's ``ret`` on the market over its trailing months.

    ``market`` has one row per ``date`` with the return ``x``; being one row per month, it is
    broadcast. The window counts calendar months, so gaps make it shorter. Fewer than ``least``
    months with both returns, or a constant market, give NULLs.
    """
    both = F.col("ret").isNotNull() & F.col("x").isNotNull()
    pairs = panel.select("permno", "date", "ret").join(F.broadcast(market), "date", "left").select(
        "permno", "date", month_number("date").alias("_m"), F.when(both, F.col("ret")).alias("y"), F.when(both, F.col("x")).alias("x")
    )
    trailing = Window.partitionBy("permno").orderBy("_m").rangeBetween(1 - months, 0)
    stats = pairs.select(
        "permno", "date", F.count("y").over(trailing).alias("n_months"),
        F.avg("x").over(trailing).alias("_x"), F.avg("y").over(trailing).alias("_y"),
        F.var_pop("x").over(trailing).alias("_xx"), F.var_pop("y").over(trailing).alias("_yy"),
        F.covar_pop("x", "y").over(trailing).alias("_xy"),
        (F.min("x").over(trailing) < F.max("x").over(trailing)).alias("_varies"),
    )
    enough = (F.col("n_months") >= least) & F.col("_varies")
    beta = F.col("_xy") / F.col("_xx")
    unexplained = F.greatest(F.col("_yy") - beta * F.col("_xy"), F.lit(0.0)) * F.col("n_months")
    return stats.select(
        "permno", "date", "n_months", F.when(enough, beta).alias("beta"),
        F.when(enough, F.col("_y") - beta * F.col("_x")).alias("alpha"),
        F.when(enough, F.sqrt(unexplained / (F.col("n_months") - 2))).alias("resid_std"),
    )


def index_stays(membership: DataFrame) -> DataFrame:
    """Unbroken stays ``(indno, permno, first_day, last_day)`` of securities in an index.

    Spells that overlap, repeat or follow on the next day form one stay; reversed spells are
    ignored. ``last_day`` is NULL for a stay without an end.
    """
    never = F.lit(OPEN_END).cast("date")
    spells = membership.select("indno", "permno", "mbrstartdt", F.coalesce("mbrenddt", never).alias("_end")).where(
        "_end >= mbrstartdt").distinct()
    order = Window.partitionBy("indno", "permno").orderBy("mbrstartdt", "_end")
    reached = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.datediff("mbrstartdt", reached) > 1
    numbered = spells.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_stay", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("indno", "permno", "_stay").agg(
        F.min("mbrstartdt").alias("first_day"), F.nullif(F.max("_end"), never).alias("last_day")
    ).drop("_stay")


def membership_event_study(panel: DataFrame, membership: DataFrame, market: DataFrame, months: int = 12) -> DataFrame:
    """Mean return above the market in the months around additions to and removals from an index.

    ``panel`` needs ``permno``, ``date`` and ``ret``; ``market`` is as in :func:`rolling_beta`.
    Every index has a row for each event and month, also without any return.
    """
    last = panel.agg(F.max("date")).scalar()
    stays = index_stays(membership)
    events = stays.select("indno", "permno", F.lit("added").alias("event"), month_number("first_day").alias("_at")).unionByName(
        stays.where(F.col("last_day") <= last).select(
            "indno", "permno", F.lit("removed").alias("event"), month_number("last_day").alias("_at"))
    )
    above = panel.join(F.broadcast(market), "date").select("permno", month_number("date").alias("_m"), (F.col("ret") - F.col("x")).alias("_r"))
    near = events.join(above, "permno").withColumn("event_month", F.col("_m") - F.col("_at")).where(
        F.col("event_month").between(-months, months))
    means = near.groupBy("indno", "event", "event_month").agg(F.count("_r").alias("n"), F.avg("_r").alias("mean_abnormal"))
    grid = membership.select("indno").distinct().select(
        "indno", F.explode(F.array(F.lit("added"), F.lit("removed"))).alias("event")
    ).select("indno", "event", F.explode(F.sequence(F.lit(-months), F.lit(months))).alias("event_month"))
    so_far = Window.partitionBy("indno", "event").orderBy("event_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(means, ["indno", "event", "event_month"], "left").select(
        "indno", "event", "event_month", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_abnormal",
        F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(so_far).alias("cum_abnormal"),
    )
