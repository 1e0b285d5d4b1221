"""Where an index's return came from: yearly contributions of industries that add up exactly.

A month's contribution is the weight held times the security's return. To add up over a
year, it is scaled by what one unit invested at the start of the year had grown to by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def yearly_growth(returns: DataFrame, ret: str = "ret_approx_B") -> DataFrame:
    """Growth within the calendar year before each date, and the whole year's return, per index.

    NULL returns are skipped. There is one row per index and month, so the windows are small.
    """
    year = Window.partitionBy("indno", F.year("date"))
    factor = F.lit(1.0) + F.coalesce(ret, F.lit(0.0))
    earlier = year.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return returns.select(
        "indno", "date", F.coalesce(F.product(factor).over(earlier), F.lit(1.0)).alias("growth"),
        (F.product(factor).over(year) - 1).alias("index_return"),
    )


def industry_contributions(weights: DataFrame, calendar: DataFrame, panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Split each index's yearly return into contributions of its industries.

    ``weights`` are the members' weights per date, of which those of rebalance dates are held,
    ``calendar`` tells which rebalance a date's holdings come from, and ``returns`` has the index's
    ``ret_approx_B``. The industry is the first digits of ``siccd`` on the date, NULL where that is missing. A
    held security without a panel row on the date belongs to no industry and adds nothing. Months of a
    security are summed before securities are counted, so no distinct count is shuffled.
    """
    spans = calendar.where("prev_rebalance_date IS NOT NULL").select("date", "prev_rebalance_date")
    held = weights.where("weight IS NOT NULL").select(
        "indno", "permno", "weight", F.col("date").alias("prev_rebalance_date")
    ).join(F.broadcast(spans), "prev_rebalance_date")
    rows = panel.select("permno", "date", "retx", F.floor(F.col("siccd") / 100).cast("int").alias("industry"))
    part = F.col("growth") * F.col("weight") * F.coalesce("retx", F.lit(0.0))
    securities = held.join(rows, ["permno", "date"]).join(F.broadcast(yearly_growth(returns)), ["indno", "date"]).groupBy(
        "indno", F.year("date").alias("year"), "industry", "permno"
    ).agg(F.sum(part).alias("part"), F.first("index_return").alias("index_return"))
    return securities.groupBy("indno", "year", "industry").agg(
        F.count(F.lit(1)).alias("n_securities"), F.sum("part").alias("contribution"), F.first("index_return").alias("index_return"))
