"""Repo trade jobs: ingest, weighted rates, dealer statistics and daily grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import repo as R
from panelspark.operators.ordered import tasks_for
from panelspark.operators.sketch import weighted_rank_summary
from panelspark.operators.timeseries import trailing_mean
from panelspark.operators import weighted as WS
from panelspark.operators.weighted import weighted_inverse_cdf, weighted_quantiles, weighted_std
from panelspark.session import job_table, stored_step
from panelspark.sources.sinks import read_written, write_table
from panelspark.sources.tables import read_table

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
QUARTILES = (0.25, 0.5, 0.75)
#: Frequencies that trades are counted by unless the caller names others.
COUNTED_FREQUENCIES = (
    "B", "D", "W", "ME", "Q", "A", "MS", "QS", "AS", "BM", "BQ", "BA", "BMS", "BQS", "BAS", "H", "T", "S", "L", "U",
)
#: Lengths in days of the spans that end on every trade day.
SPAN_DAYS = (7, 30, 365)


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trades(read_table(spark, data_dir, "repo_trades"))


def _raw(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """Raw trade reports: their group sizes bound those of the de-duplicated trades."""
    return read_table(spark, data_dir, "repo_trades").select(*columns)


def repo_trades_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean trades partitioned by start date, and rejected rows in a quarantine table.

    Returns the clean trades. They are a deterministic function of the source
    (repeated reports are identical), so the returned frame equals the stored
    table without listing its many date folders again.
    """
    clean, rejected = R.split_ingest(read_table(spark, data_dir, "repo_trades"))
    write_table(rejected, job_table(spark, "repo_trades_quarantine", data_dir, out_dir))
    write_table(clean, job_table(spark, "repo_trades_clean", data_dir, out_dir), ["start_date"], ["trade_id"])
    return clean


def weighted_average_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted average rate over all trades, with the trades and amount used."""
    t = _trades(spark, data_dir)
    both = F.col("rate").isNotNull() & F.col("start_leg_amount").isNotNull()
    return t.agg(
        R.weighted_rate().alias("weighted_rate"),
        F.count_if(both).alias("n_trades"),
        F.sum(F.when(both, F.col("start_leg_amount"))).alias("total_amount"),
    )


def grouped_weighted_average_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted average rate per normalised trade direction."""
    return _trades(spark, data_dir).groupBy("trade_direction").agg(R.weighted_rate().alias("weighted_rate"))


def weighted_average_joinback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade with its collateral type's weighted rate and its spread to it."""
    t = _trades(spark, data_dir).select("trade_id", "collateral_type", "rate", "start_leg_amount")
    j = WS.weighted_average_joinback(t, "rate", "start_leg_amount", ["collateral_type"], "group_rate")
    return j.select("trade_id", "collateral_type", "rate", "group_rate", (F.col("rate") - F.col("group_rate")).alias("spread"))


def grouped_weighted_std_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted standard deviation of rates per direction, sample and population."""
    return weighted_std(_trades(spark, data_dir), "rate", "start_leg_amount", ["trade_direction"], (1, 0),
                        ["weighted_std", "weighted_std_pop"])


def weighted_quantiles_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted rate quantiles over all trades; NULL when no trade qualifies."""
    t = _trades(spark, data_dir)
    qs = weighted_quantiles(t, "rate", "start_leg_amount", QUANTILES, [])
    grid = spark.range(len(QUANTILES)).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), (F.col("id") + 1).cast("int")).alias("q"))
    return grid.join(qs.select("q", F.col("quantile").alias("rate_quantile")), "q", "left")


def _per_dealer(dealers: DataFrame, qs: DataFrame) -> DataFrame:
    """Every dealer with each quartile; dealers come from the raw reports, which
    name the same dealers as the de-duplicated trades."""
    dealers = dealers.select("dealer_id").distinct()
    grid = dealers.select("dealer_id", F.explode(F.array(*[F.lit(q) for q in QUARTILES])).alias("q"))
    return grid.join(qs, ["dealer_id", "q"], "left").select(
        "dealer_id", "q", F.col("quantile").alias("rate_quantile"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_trades"))


def grouped_weighted_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted rate quartiles for every dealer, the heaviest included."""
    t = _trades(spark, data_dir)
    q = weighted_quantiles(t, "rate", "start_leg_amount", QUARTILES, ["dealer_id"])
    return _per_dealer(_raw(spark, data_dir, "dealer_id"), q)


def approx_weighted_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.005) -> DataFrame:
    """Dealer rate quartiles within a weighted rank error, from mergeable summaries.

    Tasks summarise trades per dealer (at most 1 / ``rank_error`` points for every
    chunk of rows), only the stored summaries are ordered, and the smallest summary rate whose
    cumulative amount share reaches q is returned. That rate is an observed trade
    rate; the share of amount strictly below it exceeds q by less than
    ``rank_error`` and the share at or below it is at least q. The points of a large
    dealer are ordered by several tasks. ``n_trades`` is an exact count.
    """
    t = _trades(spark, data_dir)
    summary = stored_step(weighted_rank_summary(t, "rate", "start_leg_amount", ["dealer_id"], rank_error), "rank-summaries")
    qs = weighted_inverse_cdf(summary, "rate", "mass", QUARTILES, ["dealer_id"])
    counts = summary.groupBy("dealer_id").agg(F.sum("n").alias("_exact_n"))
    qs = qs.join(counts, "dealer_id", "left").select("dealer_id", "q", "quantile", F.col("_exact_n").alias("n"))
    return _per_dealer(_raw(spark, data_dir, "dealer_id"), qs)


def weighted_median_bands(spark: SparkSession, data_dir: str, window_days: int = 5, scale: float = 100.0) -> DataFrame:
    """Daily weighted median rate with quartile bands, smoothed over trading days, in basis points."""
    t = _trades(spark, data_dir).withColumn("day", R.trade_day())
    raw_days = _raw(spark, data_dir, R.trade_day().alias("day"))
    q = weighted_quantiles(t, "rate", "start_leg_amount", QUARTILES, ["day"])
    days = raw_days.distinct()
    wide = days.join(q.groupBy("day").agg(
        *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n) for v, n in zip(QUARTILES, ("lower", "median", "upper"))]
    ), "day", "left")
    return wide.select("day", *[
        (trailing_mean(n, window_days, None, [], ["day"]) * F.lit(scale)).alias(n) for n in ("lower", "median", "upper")
    ])


def rolling_mean_rate(spark: SparkSession, data_dir: str, window_days: int = 5) -> DataFrame:
    """Daily weighted rate per collateral type and its trailing five-day mean."""
    d = R.daily_weighted_rates(_trades(spark, data_dir))
    return d.select("collateral_type", "day", "daily_rate",
                    trailing_mean("daily_rate", window_days, None, ["collateral_type"], ["day"]).alias("rolling_rate"))


def dealer_running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running traded amount and trade sequence number per dealer."""
    return R.dealer_running_volume(_trades(spark, data_dir))


def collateral_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weighted rates with one column per collateral type."""
    return R.rate_pivot(_trades(spark, data_dir)).select("day", *R.COLLATERAL_TYPES)


def last_rate_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last rate per collateral type on a full daily grid, empty days kept."""
    return R.last_rate_grid(_trades(spark, data_dir)).select("collateral_type", "day", "last_rate")


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar period labels of each trade time."""
    return R.period_labels(read_table(spark, data_dir, "repo_trades").dropDuplicates(["trade_id"]))


def approx_distinct_dealers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact report count and approximate distinct dealers per trade day."""
    return R.distinct_dealers_by_day(read_table(spark, data_dir, "repo_trades"))


def dealer_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open repo book of every dealer on every calendar day."""
    reports = read_table(spark, data_dir, "repo_trades")
    return R.open_positions(reports, tasks_for(reports))


def repo_fifo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received and delivered trades of every dealer, matched first in, first out."""
    return R.fifo_matches(read_table(spark, data_dir, "repo_trades"))


def trailing_median_rate(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Amount-weighted median rate per collateral type over its last trading days."""
    reports = read_table(spark, data_dir, "repo_trades")
    tasks = tasks_for(reports)
    return R.trailing_median(R.trades(reports.repartition(tasks, "trade_id")), days, tasks)


def trades_by_frequency(spark: SparkSession, data_dir: str, frequencies: tuple[str, ...] = COUNTED_FREQUENCIES) -> DataFrame:
    """Number and amount of trades per calendar period, at the frequencies that the caller names."""
    reports = read_table(spark, data_dir, "repo_trades")
    return R.trades_by_frequency(reports, frequencies, tasks_for(reports))


def distinct_dealers_by_span(spark: SparkSession, data_dir: str, spans: DataFrame | None = None, longest: int = max(SPAN_DAYS),
                             out_dir: str | None = None) -> DataFrame:
    """Store one summary of reporting dealers per trade day, and answer ``spans`` from the stored summaries.

    ``spans`` has ``first_day`` and ``last_day``, at most ``longest`` days apart; by default spans of
    :data:`SPAN_DAYS` days end on every trade day.
    """
    path = job_table(spark, "dealer_summaries", data_dir, out_dir)
    write_table(R.daily_dealer_summaries(read_table(spark, data_dir, "repo_trades")), path)
    summaries = read_written(spark, path, ["day", "n_reports", "dealers"])
    if spans is None:
        spans = summaries.select(F.explode(F.array(*map(F.lit, SPAN_DAYS))).alias("_n"), F.col("day").alias("last_day")).select(
            F.date_sub("last_day", F.col("_n") - 1).alias("first_day"), "last_day")
    return R.dealers_by_span(summaries, spans, longest)
