"""Size and value groups of securities, their factor returns, and monthly regressions on characteristics.

Cross-sections are cut at exact quantiles by running totals that spread over many tasks. Regressions
are sums of products per date, solved in place, so no task holds a whole cross-section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import month_number
from panelspark.operators.fundamentals import linked_fundamentals
from panelspark.operators.indices import value_weighted_return, with_lagged_cap
from panelspark.operators.weighted import exact_percentiles

#: Groups by size, then by book value over market cap.
SIZE_VALUE_GROUPS = ("small_low", "small_mid", "small_high", "big_low", "big_mid", "big_high")
#: Exchange whose securities set the breakpoints.
BREAKPOINT_EXCHANGE = 1
#: Characteristics of the regressions, and the fewest observations of a month.
CHARACTERISTICS, LEAST_OBSERVATIONS = ("size", "value", "momentum"), 5
#: Determinant of the characteristics' correlations below which they count as dependent.
DEPENDENT = 1e-10


def book_equity(panel: DataFrame, links: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """``permno``, ``date``, ``market_cap`` and ``book`` (assets less liabilities), both positive.

    Of several linked companies the one with the latest accounts counts, then the smallest key.
    """
    linked = linked_fundamentals(panel, links, fundamentals).where((F.col("at") > F.col("lt")) & (F.col("market_cap") > 0))
    choice = F.struct((-F.unix_date("datadate")).alias("_age"), "gvkey", (F.col("at") - F.col("lt")).alias("book"), "market_cap")
    return linked.groupBy("permno", "date").agg(F.min(choice).alias("_c")).select("permno", "date", "_c.market_cap", "_c.book")


def size_value_groups(panel: DataFrame, links: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """``permno``, ``year``, ``group_name``, ``size`` and ``bm`` of all securities sorted in June of a year.

    ``size`` is June's market cap and ``bm`` last December's book value over market cap. The median
    size and the 0.3 and 0.7 quantiles of ``bm`` among securities of :data:`BREAKPOINT_EXCHANGE` are the breakpoints for
    all; a value on a breakpoint belongs to the lower group. A year without breakpoints has no groups.
    """
    december = book_equity(panel.where(F.month("date") == 12), links, fundamentals).select(
        "permno", (F.year("date") + 1).alias("year"), (F.col("book") / F.col("market_cap")).alias("bm"))
    june = panel.where((F.month("date") == 6) & (F.col("market_cap") > 0)).select(
        "permno", F.year("date").alias("year"), "exchcd", F.col("market_cap").alias("size"))
    sorted_ = june.join(december, ["permno", "year"])
    own = sorted_.where(F.col("exchcd") == BREAKPOINT_EXCHANGE)
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("quantile")))
    median = exact_percentiles(own, "size", (0.5,), ["year"]).groupBy("year").agg(at(0.5).alias("_median"))
    value = exact_percentiles(own, "bm", (0.3, 0.7), ["year"]).groupBy("year").agg(at(0.3).alias("_low"), at(0.7).alias("_high"))
    name = F.concat(
        F.when(F.col("size") <= F.col("_median"), "small_").otherwise("big_"),
        F.when(F.col("bm") <= F.col("_low"), "low").when(F.col("bm") > F.col("_high"), "high").otherwise("mid"),
    )
    # breakpoints have one row per year
    return sorted_.join(F.broadcast(median.join(value, "year")), "year").select("permno", "year", name.alias("group_name"), "size", "bm")


def size_value_returns(panel: DataFrame, groups: DataFrame) -> DataFrame:
    """Value-weighted monthly returns of the groups, and what small earns over big and high over low.

    Groups hold from July of their year to the next June. All dates of the panel but the first have
    a row; a group without a weighted return is NULL, and so are the differences that need it.
    """
    formed = F.year("date") - F.when(F.month("date") < 7, 1).otherwise(0)
    held = with_lagged_cap(panel).withColumn("year", formed).join(groups.select("permno", "year", "group_name"), ["permno", "year"])
    returns = held.groupBy("date").pivot("group_name", list(SIZE_VALUE_GROUPS)).agg(value_weighted_return("ret"))
    dates = panel.select("date").distinct().withColumn("_first", F.min("date").over(Window.partitionBy())).where("date > _first").select("date")
    mean = lambda part: sum((F.col(g) for g in SIZE_VALUE_GROUPS if part in g), F.lit(0.0)) / sum(part in g for g in SIZE_VALUE_GROUPS)
    return dates.join(returns, "date", "left").select(
        "date", *SIZE_VALUE_GROUPS, (mean("small") - mean("big")).alias("smb"), (mean("high") - mean("low")).alias("hml"))


def characteristics(panel: DataFrame, links: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """``permno``, ``date``, ``ret`` and the characteristics known a month before, where all are.

    ``size`` is the logarithm of market cap, ``value`` that of book value over it (book values are in millions), ``momentum``
    the growth over the eleven months that end two months before.
    """
    books = book_equity(panel, links, fundamentals).select(
        "permno", (month_number("date") + 1).alias("_m"), F.log("market_cap").alias("size"),
        F.log(F.col("book") * 1_000_000 / F.col("market_cap")).alias("value"))
    earlier = Window.partitionBy("permno").orderBy("_m").rangeBetween(-12, -2)
    returns = panel.select("permno", "date", "ret", month_number("date").alias("_m")).withColumn(
        "momentum", F.when(F.count("ret").over(earlier) == 11, F.product(F.col("ret") + 1).over(earlier) - 1))
    return returns.where("ret IS NOT NULL AND momentum IS NOT NULL").join(books, ["permno", "_m"]).select("permno", "date", "ret", *CHARACTERISTICS)


def monthly_premia(observations: DataFrame) -> DataFrame:
    """Least-squares fit of ``ret`` on a constant and the three characteristics, per date.

    Characteristics are centred and scaled before the equations are solved. Fewer than
    :data:`LEAST_OBSERVATIONS` or dependent characteristics give NULLs.
    """
    names, pairs = CHARACTERISTICS, [(i, j) for i in range(3) for j in range(i, 3)]
    sums = observations.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("_y"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"_v{i}{j}") for i, j in pairs], *[F.covar_pop(c, "ret").alias(f"_r{i}") for i, c in enumerate(names)],
    )
    scale = [F.sqrt(f"_v{i}{i}") for i in range(3)]
    scaled = sums.select(
        "date", "n", "_y", "_m0", "_m1", "_m2", *[s.alias(f"_s{i}") for i, s in enumerate(scale)],
        *[F.try_divide(F.col(f"_v{i}{j}"), scale[i] * scale[j]).alias(f"_c{i}{j}") for i, j in pairs],
        *[F.try_divide(F.col(f"_r{i}"), scale[i]).alias(f"_b{i}") for i in range(3)],
    )
    matrix = [[F.col(f"_c{min(i, j)}{max(i, j)}") for j in range(3)] for i in range(3)]
    right = [F.col(f"_b{i}") for i in range(3)]
    whole = _determinant(matrix)
    slope = [
        F.try_divide(_determinant([[right[i] if j == k else matrix[i][j] for j in range(3)] for i in range(3)]), whole * F.col(f"_s{k}"))
        for k in range(3)
    ]
    solved = scaled.withColumn("_ok", F.coalesce((F.col("n") >= LEAST_OBSERVATIONS) & (whole > DEPENDENT), F.lit(False))).withColumns(
        {c: F.when(F.col("_ok"), s) for c, s in zip(names, slope)})
    constant = F.col("_y") - sum((F.col(c) * F.col(f"_m{i}") for i, c in enumerate(names)), F.lit(0.0))
    return solved.select("date", "n", F.when(F.col("_ok"), constant).alias("intercept"), *names)


def _determinant(m: list[list[Column]]) -> Column:
    minor = lambda j, k: m[1][j] * m[2][k] - m[1][k] * m[2][j]
    return m[0][0] * minor(1, 2) - m[0][1] * minor(0, 2) + m[0][2] * minor(0, 1)


def average_premia(monthly: DataFrame) -> DataFrame:
    """``coefficient``, months ``n``, ``mean`` and ``t_statistic`` of every monthly coefficient."""
    names = ("intercept", *CHARACTERISTICS)
    long = monthly.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coefficient"), F.col(c).alias("x")) for c in names])).alias("_c")).select("_c.*")
    error = F.stddev_samp("x") / F.sqrt(F.count("x"))
    return long.groupBy("coefficient").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.try_divide(F.avg("x"), error).alias("t_statistic"))
