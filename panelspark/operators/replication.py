"""Track an index with few securities: long-only weights with the smallest tracking error.

Each portfolio is a small problem of its own (an index, a rebalance date, some fifty securities and
sixty months), so Spark deals the problems to tasks and each is solved exactly there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tracking errors below this are given as 0.
NO_ERROR = 1e-5


def closest_mix_solver() -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds weights (at least 0, sum 1) whose mix of the given points lies closest to the origin.

    It is Wolfe's method: keep a few points whose best mix is known, add the point that lies furthest towards the
    origin, and drop points whose weight would fall below 0. The function is made here, inside another one, so that
    workers get its code sent and need not import this package.
    """

    def solve(points: np.ndarray, precision: float = 1e-6) -> np.ndarray:
        points = points / (np.abs(points).max() or 1.0)
        used = [int((points**2).sum(axis=1).argmin())]
        share = np.ones(1)
        for _ in range(100 * len(points)):
            mix = share @ points[used]
            towards = points @ mix
            new, length = int(towards.argmin()), mix @ mix
            # the closest mix there can be is no shorter than towards.min() / sqrt(length)
            if length < 1e-18 or length - towards[new] <= precision * length or new in used:
                break
            used, share = [*used, new], np.append(share, 0.0)
            while True:
                chosen, n = points[used], len(used)
                system = np.ones((n + 1, n + 1))
                system[:n, :n], system[n, n] = chosen @ chosen.T, 0.0
                best = np.linalg.lstsq(system, np.append(np.zeros(n), 1.0), rcond=None)[0][:n]
                if (best > 1e-12).all():
                    share = best
                    break
                falling = best <= 1e-12
                step = (share[falling] / np.maximum(share[falling] - best[falling], 1e-300)).min()
                share = share + min(step, 1.0) * (best - share)
                keep = share > 1e-12
                if keep.all():
                    keep[np.where(falling, share, np.inf).argmin()] = False
                used, share = [i for i, k in zip(used, keep) if k], share[keep]
            if new not in used:  # what is left to gain is lost in rounding
                break
        weights = np.zeros(len(points))
        weights[used] = share / share.sum()
        return weights

    return solve


def replicating_weights(weights: DataFrame, rebalances: DataFrame, panel: DataFrame, returns: DataFrame,
                        largest: int = 50, months: int = 60) -> DataFrame:
    """Weights of an index's ``largest`` members that tracked it best over the last ``months`` months, per rebalance date.

    ``weights`` are the members' cap weights, ``rebalances`` the rebalance dates and ``returns`` the index's
    ``ret_approx_B``, which is NULL on its first date only. Ties for the last place go to the smaller ``permno``, missing returns count as 0,
    and dates with a shorter history are left out. One row per candidate, also for weight 0;
    ``tracking_error`` is the root of the mean squared gap to the index.
    """
    last = Window.partitionBy("indno").orderBy("date").rowsBetween(1 - months, 0)
    histories = returns.where("ret_approx_B IS NOT NULL").withColumn(
        "history", F.collect_list(F.struct("date", "ret_approx_B")).over(last)
    ).where(F.size("history") == months).join(F.broadcast(rebalances.select(F.col("rebalance_date").alias("date"))), "date")
    place = Window.partitionBy("indno", "date").orderBy(F.desc("weight"), "permno")
    candidates = weights.where("weight > 0").join(
        F.broadcast(rebalances.select(F.col("rebalance_date").alias("date"))), "date"
    ).withColumn("place", F.row_number().over(place)).where(F.col("place") <= largest)
    asked = candidates.select("indno", "date", "permno").join(F.broadcast(histories), ["indno", "date"]).select(
        "indno", F.col("date").alias("rebalance_date"), "permno", F.inline("history"))
    gap = F.coalesce("retx", F.lit(0.0)) - F.col("ret_approx_B")
    gaps = asked.join(panel.select("permno", "date", "retx"), ["permno", "date"], "left").groupBy("indno", "rebalance_date", "permno").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("date", gap.alias("gap")))), lambda g: g["gap"]).alias("gaps"))
    solve = closest_mix_solver()
    no_error = NO_ERROR

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("permno")
        points = np.stack(group.pop("gaps").to_numpy())
        weight = solve(points)
        error = float(np.sqrt(np.mean((weight @ points) ** 2)))
        return group.assign(weight=weight, tracking_error=error if error >= no_error else 0.0)

    return gaps.groupBy("indno", "rebalance_date").applyInPandas(
        fit, "indno long, rebalance_date date, permno long, weight double, tracking_error double")


def held_returns(portfolio: DataFrame, calendar: DataFrame, panel: DataFrame, returns: DataFrame) -> DataFrame:
    """What each portfolio earned in the months after its rebalance date until the next one, beside the index."""
    spans = calendar.where("prev_rebalance_date IS NOT NULL").select("date", F.col("prev_rebalance_date").alias("rebalance_date"))
    earned = F.sum(F.col("weight") * F.coalesce("retx", F.lit(0.0))).alias("portfolio_return")
    return portfolio.join(F.broadcast(spans), "rebalance_date").join(panel.select("permno", "date", "retx"), ["permno", "date"], "left").groupBy(
        "indno", "rebalance_date", "date"
    ).agg(earned).join(returns.select("indno", "date", F.col("ret_approx_B").alias("index_return")), ["indno", "date"]).select(
        "indno", "rebalance_date", "date", "portfolio_return", "index_return")
