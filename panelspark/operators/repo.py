"""Repo trade tape: cleaning, daily rates, dealer statistics and calendar labels.

The tape is the largest table and is skewed: one dealer reports about a tenth of
all trades. Aggregates use partial aggregation, so a hot dealer or a hot
collateral type costs one small row per task; order-dependent statistics go
through the skew-safe running totals in :mod:`panelspark.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import calendar as cal
from panelspark.functions.numeric import nan_to_null
from panelspark.operators.ordered import next_known, running_totals
from panelspark.operators.weighted import weighted_mean_expr, weighted_quantiles
from panelspark.session import stored_step

#: Accepted trade directions after normalisation.
DIRECTIONS = ("RECEIVED", "DELIVERED")

#: Collateral types shown as columns of the daily pivot, in display order.
COLLATERAL_TYPES = ("UST", "AGY", "MBS", "CORP", "EQ")

#: A report arriving more than this long after the trade is late.
LATE_AFTER = "3 days"

TRADE_COLUMNS = (
    "trade_id", "trade_ts", "report_ts", "start_date", "dealer_id", "trade_direction",
    "collateral_type", "tenor_days", "rate", "start_leg_amount",
)


def normalized_direction(c: Column | str = "trade_direction") -> Column:
    """Direction trimmed of surrounding blanks and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def trades(raw: DataFrame) -> DataFrame:
    """Trades counted once per ``trade_id``, NaN rates as NULL, directions normalised.

    Repeated reports are identical copies, so any copy represents the trade.
    """
    return raw.dropDuplicates(["trade_id"]).withColumns({
        "rate": nan_to_null("rate"),
        "trade_direction": normalized_direction(),
    })


def split_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean trades, rejected rows): rejected rows have no valid direction and stay unchanged."""
    valid = normalized_direction().isin(*DIRECTIONS)
    rejected = raw.where(~F.coalesce(valid, F.lit(False)))
    clean = trades(raw.where(valid)).select(*TRADE_COLUMNS)
    return clean, rejected


def trade_day(ts: str = "trade_ts") -> Column:
    return F.col(ts).cast("date")


def weighted_rate(rate: str = "rate", amount: str = "start_leg_amount") -> Column:
    return weighted_mean_expr(rate, amount)


def daily_weighted_rates(t: DataFrame, by: tuple[str, ...] = ("collateral_type",)) -> DataFrame:
    """Amount-weighted rate per group and trade day."""
    return t.withColumn("day", trade_day()).groupBy(*by, "day").agg(weighted_rate().alias("daily_rate"))


def rate_pivot(t: DataFrame, types: tuple[str, ...] = COLLATERAL_TYPES) -> DataFrame:
    """One row per trade day, one column of weighted rate per collateral type.

    The type list is given, so the pivot needs no extra pass to find its values.
    """
    return t.withColumn("day", trade_day()).groupBy("day").pivot("collateral_type", list(types)).agg(weighted_rate())


def last_rate_grid(t: DataFrame) -> DataFrame:
    """Last non-NULL rate per collateral type and calendar day, on a full daily grid.

    The grid spans the table's first to last trade day for each non-NULL type and
    is built by exploding that range per type (the range is a scalar subquery),
    then merged with the observed values by one aggregate.
    """
    typed = t.where(F.col("collateral_type").isNotNull()).withColumn("day", trade_day())
    order = F.when(F.col("rate").isNotNull(), F.struct("trade_ts", "trade_id"))
    observed = typed.groupBy("collateral_type", "day").agg(F.max_by("rate", order).alias("last_rate"))
    span = t.select(trade_day().alias("d")).agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar()
    grid = typed.select("collateral_type").distinct().select(
        "collateral_type", F.explode(F.sequence(span.getField("lo"), span.getField("hi"))).alias("day"),
        F.lit(None).cast("double").alias("last_rate"),
    )
    return observed.unionByName(grid).groupBy("collateral_type", "day").agg(F.max("last_rate").alias("last_rate"))


def period_labels(t: DataFrame) -> DataFrame:
    """Calendar labels of each trade time: hour, day, week, month, quarter and year bounds."""
    ts = F.col("trade_ts")
    day = ts.cast("date")
    return t.select(
        "trade_id",
        cal.hour_floor(ts).alias("hour"),
        day.alias("day"),
        cal.week_end_sunday(day).alias("week_end"),
        cal.month_start(day).alias("month_start"),
        cal.month_end(day).alias("month_end"),
        cal.business_month_end(day).alias("bmonth_end"),
        cal.quarter_start(day).alias("quarter_start"),
        cal.quarter_end(day).alias("quarter_end"),
        cal.year_start(day).alias("year_start"),
        cal.year_end(day).alias("year_end"),
    )


def dealer_running_volume(t: DataFrame) -> DataFrame:
    """Trade sequence number and running traded amount per dealer in (trade_ts, trade_id) order.

    A NULL amount adds 0. The heavy dealer is spread over many tasks by the
    range plan of :func:`running_totals`.
    """
    r = running_totals(
        t.select("dealer_id", "trade_id", "trade_ts", "start_leg_amount"),
        ["dealer_id"], [F.col("trade_ts"), F.col("trade_id")],
        {"seq": F.lit(1), "amount": F.coalesce(F.col("start_leg_amount"), F.lit(0.0))}
    )
    return r.select(
        "dealer_id", "trade_id", "trade_ts",
        F.col("_cum_seq").cast("bigint").alias("trade_seq"),
        F.col("_cum_amount").alias("running_amount"),
    )


def distinct_dealers_by_day(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact report count and HyperLogLog++ estimate of distinct dealers per trade day."""
    return raw.withColumn("day", trade_day()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.approx_count_distinct("dealer_id", relative_sd).cast("bigint").alias("n_dealers_approx"),
    )


def on_time(t: DataFrame) -> DataFrame:
    """Reports that arrived no more than three days after the trade."""
    return t.where(F.col("report_ts") <= F.col("trade_ts") + F.expr(f"INTERVAL {LATE_AFTER}"))


def open_positions(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Open trades and the amounts received and delivered per dealer and calendar day.

    A trade is open from its ``start_date`` for ``tenor_days`` days. Trades of one dealer, start
    and tenor are summed before they are spread over days, so the rows made depend on the
    calendar and not on the number of trades. They are dealt to ``tasks`` by dealer and month before that, so
    that a task holds few dealers' days; without a number Spark chooses one.
    """
    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)

    counted = (raw.repartition(tasks, "trade_id") if tasks else raw).select(
        "trade_id", "dealer_id", "start_date", "tenor_days", normalized_direction().alias("trade_direction"), "start_leg_amount"
    ).where(F.col("trade_direction").isin(*DIRECTIONS) & (F.col("tenor_days") > 0)).distinct()
    amount = {d: F.sum(F.when(F.col("trade_direction") == d, F.coalesce("start_leg_amount", F.lit(0.0))).otherwise(0.0)) for d in DIRECTIONS}
    started = counted.groupBy("dealer_id", "start_date", "tenor_days").agg(
        F.count(F.lit(1)).alias("n_open"), amount["RECEIVED"].alias("received"), amount["DELIVERED"].alias("delivered"))
    last = F.date_add("start_date", F.col("tenor_days") - 1)
    months = started.withColumn("_last", last).withColumn("_month", F.explode(F.sequence(
        F.trunc("start_date", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.sequence(F.greatest("start_date", "_month"), F.least("_last", F.last_day("_month")))
    return dealt(months, "dealer_id", "_month").withColumn("day", F.explode(days)).groupBy("dealer_id", "_month", "day").agg(
        *[F.sum(c).alias(c) for c in ("n_open", "received", "delivered")]
    ).drop("_month").withColumn("net", F.col("received") - F.col("delivered"))


def fifo_matches(raw: DataFrame) -> DataFrame:
    """Match each dealer's delivered amounts with its received amounts, first in, first out.

    Laid end to end, a dealer's received trades cut its total amount into stretches, and so do its
    delivered trades. Between two neighbouring cuts lies one trade of each side, and the distance is what they
    match. Amounts count in whole cents. Both sides are ordered by range, so a heavy dealer is spread over many tasks.
    """
    cents = F.col("start_leg_amount").cast("decimal(28,2)")
    finite = F.col("start_leg_amount").isNotNull() & ~F.isnan("start_leg_amount") & (F.abs("start_leg_amount") < 1e24)
    counted = raw.dropDuplicates(["trade_id"]).withColumn("trade_direction", normalized_direction()).where(
        F.col("trade_direction").isin(*DIRECTIONS) & finite
    ).select("dealer_id", "trade_direction", "trade_ts", "trade_id", cents.alias("amount")).where("amount > 0")
    placed = running_totals(counted, ["dealer_id", "trade_direction"], ["trade_ts", "trade_id"], {"amount": "amount"}).withColumn(
        "trade", F.struct("trade_id", (F.col("_cum_amount") - F.col("amount")).alias("begin")))
    side = lambda d: F.max(F.when(F.col("trade_direction") == d, F.col("trade"))).alias(d.lower())
    cuts = placed.groupBy("dealer_id", F.col("_cum_amount").alias("cut")).agg(*map(side, DIRECTIONS))
    met = next_known(cuts, ["dealer_id"], "cut", ["received", "delivered"]).where("received IS NOT NULL AND delivered IS NOT NULL")
    return met.select(
        "dealer_id", F.col("received.trade_id").alias("received_trade_id"), F.col("delivered.trade_id").alias("delivered_trade_id"),
        (F.col("cut") - F.greatest("received.begin", "delivered.begin")).cast("double").alias("amount"),
    )


def trailing_median(t: DataFrame, days: int = 5, tasks: int | None = None) -> DataFrame:
    """Amount-weighted median rate per collateral type over all trades of its last ``days`` trading days.

    Each trade counts on its own and the next few days with trades of its type. Equal rates and amounts are
    collapsed before they are ordered, in ``tasks`` tasks. ``median_rate`` is NULL until a type has had ``days`` days.
    """
    known = t.select("collateral_type", trade_day().alias("_day"), nan_to_null("rate").alias("rate"), nan_to_null("start_leg_amount").alias("amount"))
    order = Window.partitionBy("collateral_type").orderBy("_day")  # a row per day
    calendar = known.select("collateral_type", "_day").distinct().select(
        "collateral_type", "_day", F.row_number().over(order).alias("_nth"),
        F.array_compact(F.array("_day", *[F.lead("_day", i).over(order) for i in range(1, days)])).alias("_days"))
    same = F.col("collateral_type").eqNullSafe(F.col("_type")) & (F.col("_day") == F.col("_on"))
    counts = calendar.select(F.col("collateral_type").alias("_type"), F.col("_day").alias("_on"), "_days")
    used = known.where("rate IS NOT NULL AND amount > 0")
    used = used.repartition(tasks, "rate", "amount") if tasks else used
    spread = used.join(F.broadcast(counts), same).select("collateral_type", F.explode("_days").alias("day"), "rate", "amount")
    medians = weighted_quantiles(spread, "rate", "amount", (0.5,), ["collateral_type", "day"], tasks=tasks).select(
        F.col("collateral_type").alias("_type"), F.col("day").alias("_on"), "quantile", "n")
    return calendar.join(medians, same, "left").select(
        "collateral_type", F.col("_day").alias("day"), F.coalesce("n", F.lit(0)).cast("long").alias("n_trades"),
        F.when(F.col("_nth") >= days, F.col("quantile")).alias("median_rate"))


def trades_by_frequency(raw: DataFrame, frequencies: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Number and amount of trades per period of every frequency; see :func:`~panelspark.functions.calendar.period_label`.

    Periods shorter than an hour can be as many as the trades. They are counted where the trades of their minute
    are, in ``tasks`` tasks. Longer periods are summed up from minutes.
    """
    short = [f for f in frequencies if cal.ALIASES.get(f, f) in ("min", "s", "ms", "us")]
    long = [f for f in frequencies if f not in short]

    def periods(rows: DataFrame, time: str, names: Sequence[str], *by: str) -> DataFrame:
        labels = [F.struct(F.lit(f).alias("frequency"), cal.period_label(time, f).cast("timestamp_ntz").alias("period")) for f in names]
        return rows.withColumn("_p", F.explode(F.array(*labels))).groupBy(*by, "_p.frequency", "_p.period").agg(
            F.sum("n_trades").alias("n_trades"), F.sum("total_amount").alias("total_amount")).drop(*by)

    keys = lambda c: (tasks, c) if tasks else (c,)
    counted = raw.select("trade_id", "trade_ts", "start_leg_amount").repartition(*keys("trade_id")).dropDuplicates(["trade_id"]).select(
        "trade_ts", cal.period_label("trade_ts", "min").alias("_minute"), F.lit(1).cast("long").alias("n_trades"),
        F.col("start_leg_amount").alias("total_amount")).repartition(*keys("_minute"))
    minutes = counted.groupBy("_minute").agg(F.sum("n_trades").alias("n_trades"), F.sum("total_amount").alias("total_amount"))
    found = [periods(counted, "trade_ts", short, "_minute")] if short else []
    found += [periods(minutes, "_minute", long)] if long else []
    return reduce(DataFrame.unionByName, found)


def daily_dealer_summaries(raw: DataFrame, log_size: int = 14) -> DataFrame:
    """``day``, exact ``n_reports`` and a mergeable sketch of the dealers that reported trades of that day."""
    return raw.groupBy(trade_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.hll_sketch_agg("dealer_id", log_size).alias("dealers"))


def dealers_by_span(summaries: DataFrame, spans: DataFrame, longest: int) -> DataFrame:
    """Reports and approximate distinct dealers of ``spans`` (``first_day``, ``last_day``) of up to ``longest`` days.

    Sketches of one day are merged into sketches of 2, 4, 8, ... days. A span is the union of two of them,
    one at each end, since days in both count once. Reports are the difference of two running totals.
    A longer span, one that ends before it starts, or one with a NULL is left out.
    """
    width = F.datediff("last_day", "first_day") + 1
    asked = spans.select("first_day", "last_day").distinct().where(width.between(1, longest)).withColumn("_level", F.floor(F.log2(width)).cast("int"))
    level = summaries.select("day", "dealers")
    levels = level.withColumn("_level", F.lit(0))
    for i in range(1, longest.bit_length()):
        # a block starts on every day from which it reaches a day with trades
        earlier = level.withColumn("day", F.date_sub("day", 1 << (i - 1)))
        level = stored_step(level.unionByName(earlier).groupBy("day").agg(F.hll_union_agg("dealers").alias("dealers")), "dealer-sketches")
        levels = levels.unionByName(level.withColumn("_level", F.lit(i)))
    second = F.date_sub(F.date_add("last_day", 1), F.pow(F.lit(2), F.col("_level")).cast("int"))
    halves = asked.select("first_day", "last_day", "_level", F.explode(F.array_distinct(F.array(F.col("first_day"), second))).alias("day"))
    merged = halves.join(levels, ["day", "_level"]).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("dealers")).alias("n_dealers_approx"))
    # one row per day and span end; a span's own rows come after the day's reports at its end and before them at its start
    total = Window.partitionBy().orderBy("day", "_after")
    marks = summaries.select("day", F.lit(1).alias("_after"), "n_reports", F.lit(None).cast("date").alias("other")).unionByName(
        asked.select(F.col("first_day").alias("day"), F.lit(0).alias("_after"), F.lit(0).cast("long").alias("n_reports"), F.col("last_day").alias("other"))
    ).unionByName(
        asked.select(F.col("last_day").alias("day"), F.lit(2).alias("_after"), F.lit(0).cast("long").alias("n_reports"), F.col("first_day").alias("other")))
    sums = marks.withColumn("_sum", F.sum("n_reports").over(total.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = sums.where("_after = 2").select(F.col("other").alias("first_day"), F.col("day").alias("last_day"), F.col("_sum").alias("_to"))
    begins = sums.where("_after = 0").select(F.col("day").alias("first_day"), F.col("other").alias("last_day"), F.col("_sum").alias("_before"))
    return ends.join(begins, ["first_day", "last_day"]).join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", (F.col("_to") - F.col("_before")).alias("n_reports"), F.coalesce("n_dealers_approx", F.lit(0)).cast("long").alias("n_dealers_approx"))
