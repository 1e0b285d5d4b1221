"""Weighted statistics: means, standard deviations and quantiles, per group.

Means and standard deviations are plain aggregates with partial (map-side)
aggregation, so a hot group costs no more than a cold one. Quantiles need order
within a group; they use :func:`panelspark.operators.ordered.running_totals`,
which spreads large groups over many tasks. Identical (value, weight) rows are
collapsed first: they are interchangeable in the sort, and a run of them is
represented exactly by its first and last position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.ordered import running_totals


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_mean_expr(value: Column | str, weight: Column | str) -> Column:
    """sum(w * x) / sum(w) over rows where both are non-NULL; NULL when the total is 0.

    Weights of rows with a missing value stay out of the denominator.
    """
    x, w = _c(value), _c(weight)
    both = x.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(both, x * w)), F.sum(F.when(both, w)))


def weighted_average(df: DataFrame, value: str, weight: str, by: Sequence[str] = (), out: str = "weighted_mean") -> DataFrame:
    """Weighted mean per group (one row per group; NULL keys form a group)."""
    agg = weighted_mean_expr(value, weight).alias(out)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def weighted_average_joinback(df: DataFrame, value: str, weight: str, by: Sequence[str], out: str) -> DataFrame:
    """Every input row with its group's weighted mean in column ``out``.

    Groups are codes or calendar periods, so their number doesn't grow with the rows.
    The small table of means is broadcast and rows stay where they are.
    """
    means = weighted_average(df, value, weight, by, out)
    renamed = means.select(*[F.col(b).alias(f"_g_{b}") for b in by], out)
    cond = None
    for b in by:
        c = F.col(b).eqNullSafe(F.col(f"_g_{b}"))
        cond = c if cond is None else cond & c
    return df.join(F.broadcast(renamed), cond, "left").drop(*[f"_g_{b}" for b in by])


def weighted_std(df: DataFrame, value: str, weight: str, by: Sequence[str], ddofs: Sequence[int] = (1, 0), names: Sequence[str] | None = None) -> DataFrame:
    """Weighted standard deviation per group for each ``ddof``.

    Over rows with non-NULL value and weight: n rows (zero weights included),
    W = sum(w), mu = weighted mean; groups without such a row give NULLs; std = sqrt(sum(w (x - mu)^2) / (((n - ddof) / n) W)),
    NULL when W is 0 or n <= ddof. Computed in one pass from sum(w), sum(w x) and
    sum(w x^2) around a per-group shift (the first-pass mean) for stability. Groups are codes or
    calendar periods; their few means are broadcast.
    """
    names = list(names or [f"weighted_std_ddof{d}" for d in ddofs])
    x, w = F.col(value), F.col(weight)
    both = x.isNotNull() & w.isNotNull()
    rows = df.select(*by, F.when(both, x).alias(value), F.when(both, w).alias(weight))
    stats = rows.groupBy(*by).agg(
        F.count(value).alias("_n"),
        F.sum(w).alias("_W"),
        F.try_divide(F.sum(w * x), F.sum(w)).alias("_mu"),
    )
    if by:
        cond = None
        for b in by:
            c = F.col(b).eqNullSafe(F.col(f"_s_{b}"))
            cond = c if cond is None else cond & c
        s = stats.select(*[F.col(b).alias(f"_s_{b}") for b in by], "_n", "_W", "_mu")
        joined = rows.join(F.broadcast(s), cond, "inner")
    else:
        # One group: the statistics are one scalar subquery, no join needed.
        one = stats.select(F.struct("_n", "_W", "_mu")).scalar()
        joined = rows.withColumns({c: one.getField(c) for c in ("_n", "_W", "_mu")})
    dev_aggs = [
        F.first("_n").alias("_n"), F.first("_W").alias("_W"),
        F.sum(w * (x - F.col("_mu")) * (x - F.col("_mu"))).alias("_ss"),
    ]
    dev = joined.groupBy(*by).agg(*dev_aggs) if by else joined.agg(*dev_aggs)
    out = []
    for d, name in zip(ddofs, names):
        denom = (F.col("_n") - F.lit(d)) / F.col("_n") * F.col("_W")
        ok = (F.col("_W") != 0) & (F.col("_n") > d)
        out.append(F.when(ok, F.sqrt(F.try_divide(F.col("_ss"), denom))).alias(name))
    return dev.select(*by, *out)


def _collapse(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("_copies"))


def weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    old_style: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Exact weighted quantiles per group, long format ``(*by, q, quantile, n)``.

    Rows with a non-NULL value and a positive weight are sorted by (value, weight);
    row i sits at p_i = (S_i - w_i / 2) / W with S_i the running weight. The
    q-quantile interpolates linearly between the neighbouring positions and takes
    the first or last value outside [p_1, p_n]. ``n`` counts the rows used. Groups
    without a qualifying row are absent. ``q`` must lie in [0, 1]. ``tasks`` is as in :func:`running_totals`.

    With ``old_style`` the positions are first rescaled to run from 0 at the first
    row to 1 at the last; that equals evaluating the plain rule at
    p_1 + q (p_n - p_1), which is how it is computed.
    """
    for q in qs:
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {q} outside [0, 1]")
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0)).select(*by, value, weight)
    runs = _collapse(rows, by, [value, weight])
    cum = running_totals(
        runs, by, [F.col(value), F.col(weight)],
        {"w": F.col(weight) * F.col("_copies"), "n": F.col("_copies")}, tasks
    )
    W = F.col("_tot_w")
    w = F.col(weight)
    first_p = (F.col("_cum_w") - w * F.col("_copies") + w / 2) / W
    last_p = (F.col("_cum_w") - w / 2) / W
    cum = cum.withColumns({"_p0": first_p, "_p1": last_p})
    if old_style:
        ends = cum.groupBy(*by).agg(F.min("_p0").alias("_pa"), F.max("_p1").alias("_pb")) if by else \
            cum.agg(F.min("_p0").alias("_pa"), F.max("_p1").alias("_pb"))
        if by:
            ends = ends.select(*[F.col(b).alias(f"_e_{b}") for b in by], "_pa", "_pb")
            cond = None
            for b in by:
                e = F.col(b).eqNullSafe(F.col(f"_e_{b}"))
                cond = e if cond is None else cond & e
            cum = cum.join(ends, cond, "inner").drop(*[f"_e_{b}" for b in by])
        else:
            one = ends.select(F.struct("_pa", "_pb")).scalar()
            cum = cum.withColumns({c: one.getField(c) for c in ("_pa", "_pb")})

    def target(q: float):
        if old_style:
            return F.col("_pa") + F.lit(float(q)) * (F.col("_pb") - F.col("_pa"))
        return F.lit(float(q))

    aggs = [F.max("_tot_n").alias("n")]
    for i, q in enumerate(qs):
        ql = target(q)
        if old_style:
            cum = cum.withColumn(f"_t{i}", ql)
            ql = F.col(f"_t{i}")
        lo = F.when(F.col("_p1") <= ql, F.col("_p1")).when(F.col("_p0") <= ql, ql)
        hi = F.when(F.col("_p0") >= ql, F.col("_p0")).when(F.col("_p1") >= ql, ql)
        aggs += [
            F.max(lo).alias(f"_lp{i}"), F.max_by(F.col(value), lo).alias(f"_lv{i}"),
            F.min(hi).alias(f"_hp{i}"), F.min_by(F.col(value), hi).alias(f"_hv{i}"),
            F.max(ql).alias(f"_tq{i}"),
        ]
    per_group = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    rows_q = []
    for i, q in enumerate(qs):
        lp, lv, hp, hv = (F.col(f"_{k}{i}") for k in ("lp", "lv", "hp", "hv"))
        est = (
            F.when(lv.isNull(), hv).when(hv.isNull(), lv).when(hp == lp, lv)
            .otherwise(lv + (F.col(f"_tq{i}") - lp) * (hv - lv) / (hp - lp))
        )
        rows_q.append(F.struct(F.lit(float(q)).alias("q"), est.alias("quantile")))
    return per_group.select(*by, "n", F.explode(F.array(*rows_q)).alias("_r")).select(
        *by, "_r.q", "_r.quantile", "n"
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unweighted percentiles by linear interpolation at position q * (n - 1).

    Same definition as NumPy's default; NULL values are skipped. Long format
    ``(*by, q, quantile, n)``; groups with no value are absent. Equal values are
    collapsed and the position search is one aggregate over running counts.
    """
    by = list(by)
    runs = _collapse(df.where(F.col(value).isNotNull()).select(*by, value), by, [value])
    cum = running_totals(runs, by, [F.col(value)], {"n": F.col("_copies")})
    C = F.col("_cum_n")
    aggs = [F.max("_tot_n").alias("n")]
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_tot_n") - 1)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min_by(F.col(value), F.when(C > lo_i, C)).alias(f"_lo{i}"),
            F.min_by(F.col(value), F.when(C > hi_i, C)).alias(f"_hi{i}"),
            F.max(pos - lo_i).alias(f"_fr{i}"),
        ]
    per_group = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    rows_q = []
    for i, q in enumerate(qs):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        est = F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo))
        rows_q.append(F.struct(F.lit(float(q)).alias("q"), est.alias("quantile")))
    return per_group.select(*by, "n", F.explode(F.array(*rows_q)).alias("_r")).select(*by, "_r.q", "_r.quantile", "n")


def weighted_inverse_cdf(
    df: DataFrame,
    value: str,
    weight: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Smallest observed value v with weight share(x <= v) >= q, per group.

    Always an observed value, with share(x < v) < q <= share(x <= v), so it meets
    any rank-error tolerance. Rows with NULL value or non-positive weight are
    ignored. Values are collapsed to their weight totals before ordering, which
    shrinks groups with many repeated values. Long format ``(*by, q, quantile, n)``.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    per_value = rows.groupBy(*by, value).agg(F.sum(weight).alias("_w"), F.count(F.lit(1)).alias("_copies"))
    cum = running_totals(per_value, by, [F.col(value)], {"w": F.col("_w"), "n": F.col("_copies")})
    aggs = [F.max("_tot_n").alias("n")]
    for i, q in enumerate(qs):
        reached = F.col("_cum_w") >= F.lit(float(q)) * F.col("_tot_w")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(f"_v{i}"))
    per_group = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    rows_q = [F.struct(F.lit(float(q)).alias("q"), F.col(f"_v{i}").alias("quantile")) for i, q in enumerate(qs)]
    return per_group.select(*by, "n", F.explode(F.array(*rows_q)).alias("_r")).select(*by, "_r.q", "_r.quantile", "n")
