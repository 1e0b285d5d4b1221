"""Size and value factors on a small made-up panel, and regressions against a least-squares library."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import factors
from panelspark.plans import studies as su
from panelspark.plans.fundamentals import linked_fundamentals_panel
from panelspark.plans.panel import panel_of

D = dt.date
JUNE, JULY, DECEMBER = D(2020, 6, 30), D(2020, 7, 31), D(2019, 12, 31)


def books(spark, values):
    """Primary links and last year's accounts of each security; ``values`` are assets, with no liabilities."""
    links = spark.createDataFrame([(f"{p:06}", p, "LC", "P", D(2000, 1, 1), None) for p in values],
                                  "gvkey string, lpermno long, linktype string, linkprim string, linkdt date, linkenddt date")
    rows = [(f"{p:06}", D(2019, 6, 30), float(v), 0.0, "STD", "C", "INDL") for p, v in values.items()]
    return links, spark.createDataFrame(rows, "gvkey string, datadate date, at double, lt double, datafmt string, consol string, indfmt string")


def test_values_on_a_breakpoint_belong_to_the_lower_group(spark):
    # sizes 1..5 on the main exchange: the median is security 3's. Book values are 1..11 over a cap of 1: quantiles 4 and 8
    size = {p: float(p) for p in range(1, 12)}
    rows = [(p, DECEMBER, 1, 1.0) for p in size] + [(p, JUNE, 1, s) for p, s in size.items()] + [(20, JUNE, 2, 6.0), (20, DECEMBER, 2, 1.0), (21, JUNE, 1, None)]
    panel = spark.createDataFrame(rows, "permno long, date date, exchcd int, market_cap double")
    got = {r.permno: r.group_name for r in factors.size_value_groups(panel, *books(spark, {**size, 20: 8.5, 21: 1})).collect()}
    assert got == {1: "small_low", 2: "small_low", 3: "small_low", 4: "small_low", 5: "small_mid", 6: "small_mid", 7: "big_mid",
                   8: "big_mid", 9: "big_high", 10: "big_high", 11: "big_high", 20: "small_high"}
    elsewhere = panel.withColumn("exchcd", F.lit(3))
    assert factors.size_value_groups(elsewhere, *books(spark, size)).count() == 0


def test_factors_are_differences_of_group_means(spark):
    groups = spark.createDataFrame([(i, 2020, g) for i, g in enumerate(factors.SIZE_VALUE_GROUPS)] + [(9, 2020, "big_high")], "permno long, year int, group_name string")
    rets = {0: 0.01, 1: 0.02, 2: 0.03, 3: 0.04, 4: 0.05, 5: 0.06, 9: 0.18}
    rows = [(p, JUNE, None, 10.0 if p != 9 else 5.0, 1.0) for p in rets] + [(p, JULY, r, 1.0, 1.0) for p, r in rets.items()] + [(0, D(2021, 7, 30), 0.5, 1.0, 1.0)]
    panel = spark.createDataFrame(rows, "permno long, date date, ret double, shrout double, altprc double").withColumn("retx", F.col("ret"))
    got = {r.date: r for r in factors.size_value_returns(panel, groups).collect()}
    assert set(got) == {JULY, D(2021, 7, 30)} and got[D(2021, 7, 30)].small_low is None and got[D(2021, 7, 30)].smb is None
    july = got[JULY]
    assert july.big_high == pytest.approx(0.10)  # two thirds at 6% and one third at 18%
    assert july.smb == pytest.approx(0.02 - (0.04 + 0.05 + 0.10) / 3) and july.hml == pytest.approx((0.03 + 0.10) / 2 - (0.01 + 0.04) / 2)


def test_stored_groups_and_returns(spark, sf001, out_dir):
    result = su.size_value_factors(spark, sf001, out_dir=out_dir)
    dates = [r.date for r in panel_of(spark, sf001).select("date").distinct().orderBy("date").collect()]
    assert sorted(r.date for r in result.collect()) == dates[1:] and result.where("hml is not null").count() > 100
    groups = spark.read.parquet(f"{out_dir}/size_value_groups")
    assert {r.group_name for r in groups.select("group_name").distinct().collect()} == set(factors.SIZE_VALUE_GROUPS)
    assert spark.read.parquet(f"{out_dir}/size_value_factors").count() == result.count()


def plain_observations(spark, folder):
    """Size, value and momentum of the month before, looked up row by row."""
    month = lambda d: d.year * 12 + d.month
    book, returns = {}, defaultdict(dict)
    for r in linked_fundamentals_panel(spark, folder).where("at > lt and market_cap > 0").collect():
        key = (r.permno, month(r.date))
        book[key] = min(book.get(key, (0, "~")), (-r.datadate.toordinal(), r.gvkey, r["at"] - r["lt"], r.market_cap))
    for r in panel_of(spark, folder).select("permno", "date", "ret").collect():
        returns[r.permno][month(r.date)] = (r.date, r.ret)
    found = defaultdict(list)
    for permno, own in returns.items():
        for m, (date, ret) in own.items():
            past = [own.get(m - i, (None, None))[1] for i in range(2, 13)]
            if ret is not None and None not in past and (permno, m - 1) in book:
                *_, equity, cap = book[permno, m - 1]
                found[date].append((ret, 1.0, math.log(cap), math.log(equity * 1e6 / cap), math.prod(1 + x for x in past) - 1))
    return found


def test_premia_equal_a_least_squares_library(spark, sf001, out_dir):
    rows = {r.date: r for r in su.characteristic_premia(spark, sf001, out_dir=out_dir).collect()}
    found = plain_observations(spark, sf001)
    assert set(rows) == set(found) and sum(len(x) >= 5 for x in found.values()) > 100
    fitted = defaultdict(list)
    for date, own in found.items():
        y, x = np.array(own)[:, 0], np.array(own)[:, 1:]
        got = [rows[date][c] for c in ("intercept", *factors.CHARACTERISTICS)]
        assert rows[date].n == len(own)
        if len(own) < 5:
            assert got == [None] * 4
        else:
            assert got == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-6, abs=1e-9)
            for name, value in zip(("intercept", *factors.CHARACTERISTICS), got):
                fitted[name].append(value)
    for r in spark.read.parquet(f"{out_dir}/average_premia").collect():
        own = np.array(fitted[r.coefficient])
        assert (r.n, r["mean"], r.t_statistic) == (len(own), pytest.approx(own.mean()), pytest.approx(own.mean() / (own.std(ddof=1) / len(own) ** 0.5)))


def test_dependent_characteristics_give_nulls(spark):
    rows = [(JUNE, 0.1 * i, float(i), 2.0 * i + 1, float(i * i)) for i in range(8)] + [(JULY, 0.1 * i, float(i), 3.0, float(i * i)) for i in range(8)]
    table = spark.createDataFrame(rows, "date date, ret double, size double, value double, momentum double")
    assert [(r.n, r.intercept, r.size, r.value, r.momentum) for r in factors.monthly_premia(table).collect()] == [(8, None, None, None, None)] * 2
