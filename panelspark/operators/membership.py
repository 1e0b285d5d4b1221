"""Index membership: members on a date, member caps, rebalanced weights, approximations.

Membership is a set of validity spells per (permno, indno). Joining the panel to
the spells is an equi-join on ``permno`` with the date range as a residual
filter; overlapping or repeated spells are collapsed by de-duplicating on
(indno, permno, date), which the join output is already partitioned for.

Quarterly rebalancing carries the *rebalance date* forward on the small table of
dates (one row per month), then equi-joins the weights set on that date. It
never forward-fills per security, so leavers drop out at the next rebalance and
held securities need no row on the holding date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import REBALANCE_MONTHS, month_start
from panelspark.functions.numeric import pearson
from panelspark.operators.timeseries import compound

#: Date range of the membership-index study.
MEMBERSHIP_START = "1990-01-31"
MEMBERSHIP_END = "2023-12-29"

#: Stand-in end date of an open spell.
OPEN_END = "9999-12-31"


def spell_covers(date_col: Column, start: Column, end: Column) -> Column:
    """start <= date <= end, a NULL end meaning the spell is still open."""
    return (date_col >= start) & (date_col <= F.coalesce(end, F.lit(OPEN_END).cast("date")))


def spells_on(membership: DataFrame, as_of: str) -> DataFrame:
    """Spells in force on ``as_of`` (both ends inclusive, NULL end open)."""
    return membership.where(spell_covers(F.lit(as_of).cast("date"), F.col("mbrstartdt"), F.col("mbrenddt")))


def member_rows(panel: DataFrame, membership: DataFrame, columns: Sequence[str] = ("market_cap",)) -> DataFrame:
    """Panel rows of securities that are members of ``indno`` on the row's date, once each."""
    # Repeated spells are removed before the join (with map-side combining), so
    # copies of a spell can never multiply panel rows.
    spells = membership.select(
        F.col("permno").alias("_s_permno"), "indno", "mbrstartdt", "mbrenddt"
    ).dropDuplicates()
    cond = (F.col("permno") == F.col("_s_permno")) & spell_covers(F.col("date"), F.col("mbrstartdt"), F.col("mbrenddt"))
    joined = panel.join(spells, cond, "inner")
    return joined.select("indno", "permno", "date", *columns).dropDuplicates(["indno", "permno", "date"])


def study_dates(panel: DataFrame, start: str = MEMBERSHIP_START, end: str = MEMBERSHIP_END) -> DataFrame:
    """Distinct panel dates within the closed study range."""
    return panel.select("date").where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()


def index_date_grid(membership: DataFrame, dates: DataFrame) -> DataFrame:
    """Every (indno, date) pair for the indices in ``membership``.

    The date list is one row per month, so it is handed to each index as a
    scalar array (a bounded subquery) and exploded, rather than joined.
    """
    date_list = dates.agg(F.sort_array(F.collect_list("date"))).scalar()
    return membership.select("indno").distinct().select("indno", F.explode(date_list).alias("date"))


def member_market_cap(panel: DataFrame, membership: DataFrame, start: str = MEMBERSHIP_START, end: str = MEMBERSHIP_END) -> DataFrame:
    """Members' total adjusted cap and member count per index and study date; 0 when none."""
    dates = study_dates(panel, start, end)
    in_range = panel.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    members = member_rows(in_range, membership)
    sums = members.groupBy("indno", "date").agg(
        F.sum("market_cap").alias("_cap"), F.count(F.lit(1)).alias("_n")
    )
    grid = index_date_grid(membership, dates)
    return grid.join(sums, ["indno", "date"], "left").select(
        "indno", "date",
        F.coalesce(F.col("_cap"), F.lit(0.0)).alias("sp500_market_cap"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_constituents"),
    )


def method_a(member_caps: DataFrame, published: DataFrame) -> DataFrame:
    """Approximation A: members' cap rebased to the first published level, its returns and growth.

    Rows are matched to the published series by calendar month (inner). Windows
    run per index over one row per month.
    """
    pub = published.select(month_start("caldt").alias("_m"), "spindx", "sprtrn")
    j = member_caps.withColumn("_m", month_start("date")).join(pub, "_m", "inner").drop("_m")
    w = Window.partitionBy("indno").orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("sp500_market_cap")
    j = j.withColumns({
        "sp500_market_cap_norm": F.try_divide(cap, F.first(cap).over(whole)) * F.first("spindx").over(whole),
        "ret_approx_A": F.try_divide(cap, F.lag(cap, 1).over(w)) - F.lit(1.0),
    })
    j = compound(j, "ret_approx_A", ["indno"], "date", "cumret_approx_A")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("sp500_cumret", F.product(F.lit(1.0) + F.col("sprtrn")).over(running))
    return j.select(
        "indno", "date", "spindx", "sprtrn", "sp500_market_cap", "n_constituents",
        "sp500_market_cap_norm", "ret_approx_A", "cumret_approx_A", "sp500_cumret",
    )


def member_weights(panel: DataFrame, membership: DataFrame, start: str = MEMBERSHIP_START, end: str = MEMBERSHIP_END) -> DataFrame:
    """Cap weights of members per index and date, cap = |prc| * shrout.

    Totals per (indno, date) are a partial aggregate, broadcast back: one row per
    index and month.
    """
    in_range = panel.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    members = member_rows(in_range.withColumn("cap", F.abs(F.col("prc")) * F.col("shrout")), membership, ["cap"])
    totals = members.groupBy("indno", "date").agg(F.sum("cap").alias("_total"))
    return members.join(F.broadcast(totals), ["indno", "date"], "inner").select(
        "indno", "date", "permno", "cap", F.try_divide(F.col("cap"), F.col("_total")).alias("weight")
    )


def rebalance_calendar(dates: DataFrame, months: Sequence[int] = REBALANCE_MONTHS) -> DataFrame:
    """For each date: the latest rebalance date on or before it, and the previous date.

    Rebalance dates are the dates in ``months`` plus the earliest date. The input
    has one row per month, so the unpartitioned window is small.
    """
    w = Window.partitionBy().orderBy("date")
    is_reb = F.month("date").isin(*months) | (F.row_number().over(w) == 1)
    with_flag = dates.withColumn("_reb", F.when(is_reb, F.col("date")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cal = with_flag.withColumn("rebalance_date", F.last("_reb", ignorenulls=True).over(running))
    cal = cal.withColumns({
        "prev_date": F.lag("date", 1).over(w),
        "prev_rebalance_date": F.lag("rebalance_date", 1).over(w),
    })
    return cal.select("date", "rebalance_date", "prev_date", "prev_rebalance_date")


def rebalanced_weights(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weights set on each date's rebalance date, held unchanged (no drift).

    The calendar has one row per month and is broadcast, so weights stay where they are.
    """
    set_weights = weights.where(F.col("weight").isNotNull()).select(
        "indno", "permno", F.col("date").alias("rebalance_date"), "weight"
    )
    cal = calendar.select("date", "rebalance_date")
    return set_weights.join(F.broadcast(cal), "rebalance_date", "inner").select("indno", "date", "permno", "rebalance_date", "weight")


def rebalance_turnover(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Change of the held portfolio at each rebalance after the first, per index.

    The weights set on a rebalance date are compared with those set on the
    previous rebalance date: ``n_added`` securities enter, ``n_removed`` leave and
    ``turnover = 0.5 * sum |w_new - w_old|`` (one-way; 0 for an unchanged
    portfolio, 1 for a full replacement). Both weight sets are keyed by the
    rebalance they lead into, so a single full outer join on (indno, permno, date)
    lines them up.
    """
    rebal = calendar.select("rebalance_date").distinct()
    w = Window.partitionBy().orderBy("rebalance_date")
    pairs = rebal.select(F.col("rebalance_date").alias("date"),
                         F.lag("rebalance_date", 1).over(w).alias("prev_rebalance_date")).where(
        F.col("prev_rebalance_date").isNotNull())
    set_w = weights.where(F.col("weight").isNotNull()).select("indno", "permno", "date", "weight")
    new = set_w.join(pairs.select("date"), "date", "left_semi").select(
        "indno", "permno", "date", F.col("weight").alias("w_new"))
    old = set_w.join(pairs, set_w["date"] == pairs["prev_rebalance_date"], "inner").select(
        "indno", "permno", pairs["date"].alias("date"), F.col("weight").alias("w_old"))
    both = new.join(old, ["indno", "permno", "date"], "full_outer")
    return both.groupBy("indno", "date").agg(
        F.count_if(F.col("w_old").isNull()).alias("n_added"),
        F.count_if(F.col("w_new").isNull()).alias("n_removed"),
        (F.lit(0.5) * F.sum(F.abs(F.coalesce("w_new", F.lit(0.0)) - F.coalesce("w_old", F.lit(0.0))))).alias("turnover"),
    )


def method_b(weights: DataFrame, calendar: DataFrame, panel: DataFrame, grid: DataFrame) -> DataFrame:
    """Approximation B: sum of the previous date's held weights times today's ``retx``.

    A held security with no panel row or a NULL ``retx`` adds 0; weights are not
    renormalised; 0 when nothing is held; NULL on the earliest date.
    """
    set_weights = weights.where(F.col("weight").isNotNull()).select(
        "indno", "permno", F.col("date").alias("prev_rebalance_date"), "weight"
    )
    cal = calendar.where(F.col("prev_rebalance_date").isNotNull()).select("date", "prev_rebalance_date")
    held = set_weights.join(F.broadcast(cal), "prev_rebalance_date", "inner")
    rets = panel.select("permno", "date", "retx")
    contrib = held.join(rets, ["permno", "date"], "left").groupBy("indno", "date").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("retx"), F.lit(0.0))).alias("_r")
    )
    first = calendar.where(F.col("prev_date").isNull()).select(F.col("date").alias("_first"))
    out = grid.join(contrib, ["indno", "date"], "left").join(first, F.col("date") == F.col("_first"), "left")
    return out.select(
        "indno", "date",
        F.when(F.col("_first").isNull(), F.coalesce(F.col("_r"), F.lit(0.0))).alias("ret_approx_B"),
    )


def approximations(a: DataFrame, b: DataFrame) -> DataFrame:
    """Approximations A and B side by side per (indno, date) (inner)."""
    return a.join(b, ["indno", "date"], "inner").select(
        "indno", "date", "n_constituents", "spindx", "sprtrn", "sp500_market_cap", "sp500_market_cap_norm",
        "ret_approx_A", "cumret_approx_A", "sp500_cumret", "ret_approx_B",
    )


def comparison(approx: DataFrame) -> DataFrame:
    """Date-by-date gaps, B's growth and B's level rebased to the first published level."""
    w = Window.partitionBy("indno").orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rb = F.col("ret_approx_B")
    later = F.when(F.row_number().over(w) > 1, rb)
    out = compound(approx, "ret_approx_B", ["indno"], "date", "cumret_approx_B")
    out = out.withColumn("_later", later)
    out = out.withColumns({
        "gap_B": rb - F.col("sprtrn"),
        "gap_A_B": F.col("ret_approx_A") - rb,
        "level_approx_B": F.first("spindx").over(whole)
        * F.coalesce(F.product(F.lit(1.0) + F.col("_later")).over(running), F.lit(1.0)),
    })
    return out.select("indno", "date", "gap_B", "gap_A_B", "cumret_approx_B", "level_approx_B")


def tracking_summary(approx: DataFrame, years: float) -> DataFrame:
    """Per index: correlations, mean gaps, member-count range, peak growth per year, first level ratio."""
    sp = F.col("sprtrn")
    return approx.groupBy("indno").agg(
        F.count(F.lit(1)).alias("n_months"),
        pearson(sp, F.col("ret_approx_A")).alias("corr_A"),
        pearson(sp, F.col("ret_approx_B")).alias("corr_B"),
        F.abs(F.avg("ret_approx_A") - F.avg(sp)).alias("mean_gap_A"),
        F.abs(F.avg("ret_approx_B") - F.avg(sp)).alias("mean_gap_B"),
        F.min("n_constituents").alias("min_constituents"),
        F.max("n_constituents").alias("max_constituents"),
        (F.max("cumret_approx_A") / F.lit(years)).alias("peak_cumret_A_per_year"),
        (F.max("sp500_cumret") / F.lit(years)).alias("peak_cumret_actual_per_year"),
        F.min_by(F.try_divide(F.col("sp500_market_cap_norm"), F.col("spindx")), F.col("date")).alias("first_level_ratio"),
    )


def free_float_level(panel: DataFrame, membership: DataFrame, factors: DataFrame, divisors: DataFrame) -> DataFrame:
    """Free-float index level per index and date: sum(|prc| * shrout * factor) / divisor.

    ``factors`` has the share of a security that is free to trade (``permno``, ``date``, ``factor``).
    A month without one takes the security's last known factor, and 1 before the first.
    ``divisors`` (``indno``, ``date``, ``divisor``) hold until the next one of the index; before the first, and
    on dates when no member has a price and shares, the level is NULL. There are a few per index, and they are broadcast.
    """
    dated = panel.select("permno", "date", (F.abs("prc") * F.col("shrout")).alias("_cap"), F.lit(None).cast("double").alias("factor"))
    known = factors.where("factor is not null").groupBy("permno", "date").agg(F.max("factor").alias("factor")).select(
        "permno", "date", F.lit(None).cast("double").alias("_cap"), "factor", F.lit(False).alias("_row"))
    until = Window.partitionBy("permno").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    free = dated.withColumn("_row", F.lit(True)).unionByName(known).withColumn(
        "_free", F.col("_cap") * F.coalesce(F.last("factor", ignorenulls=True).over(until), F.lit(1.0))).where("_row")
    caps = member_rows(free, membership, ["_free"]).groupBy("indno", "date").agg(
        F.count(F.lit(1)).alias("n_constituents"), F.sum("_free").alias("float_market_cap"))
    order = Window.partitionBy("indno").orderBy("date")
    spans = divisors.select(F.col("indno").alias("_i"), F.col("date").alias("_from"), F.lead("date").over(
        order).alias("_until"), "divisor")
    holds = (F.col("indno") == F.col("_i")) & (F.col("date") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("date") < F.col("_until")))
    return caps.join(F.broadcast(spans), holds, "left").select(
        "indno", "date", "n_constituents", "float_market_cap", "divisor",
        F.try_divide("float_market_cap", "divisor").alias("index_level"),
    )
