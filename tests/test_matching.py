"""Name matches, trade matches, timelines and trailing statistics against plain computations of the same."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.operators import repo as R
from panelspark.operators import similarity
from panelspark.operators.ordered import running_totals
from panelspark.operators.similarity import plain_name, similar_names
from panelspark.operators.timeline import security_timeline
from panelspark.plans import repo as rp, studies as su
from panelspark.sources.tables import TableSet

D = dt.date


def grams(name):
    return {name[i:i + 3] for i in range(len(name) - 2)}


def plainly(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return re.sub("[^A-Z0-9]+", " ", letters.upper()).strip()


def alike(a, b):
    a, b = grams(a), grams(b)
    return len(a & b) / len(a | b) if a | b else 0.0


def test_names_lose_accents_case_and_punctuation(spark):
    names = ["Société Générale, S.A.", "  ÅNGSTRÖM--ab ", "straße 7", "étude", "", "¿?"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(plain_name(F.col("n"))).collect()
    assert [r[0] for r in rows] == [plainly(n) for n in names] == ["SOCIETE GENERALE S A", "ANGSTROM AB", "STRASSE 7", "ETUDE", "", ""]


def test_names_with_one_string_are_shared_by_tasks(spark):
    names = spark.range(1000).select(F.col("id").alias("left_name"), F.lit("ABC").alias("gram"))
    places = similarity.dealt(names, F.pmod(F.hash("left_name"), F.lit(similarity.SHARES))).select(F.spark_partition_id()).distinct()
    assert places.count() > 2


def test_similar_names_equal_all_pairs(spark):
    words = ["NORTHERN", "NORTH", "STEEL", "STEELS", "HOLDING", "HOLDINGS", "AB", "CO"]
    names = [" ".join(words[(i * k + j) % 8] for j in range(1 + i % 3)) for i in range(40) for k in (1, 3, 5)] + ["AB", "ABC", "", "AAAAAA"]
    table = spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    for percent in (50, 70, 100):
        got = {(r.left_name, r.right_name): r.score for r in similar_names(table, table, percent).collect()}
        want = {(a, b): s for a in set(names) for b in set(names) if (s := alike(a, b)) >= percent / 100 - 1e-12}
        assert got == pytest.approx(want)


def test_company_matches_equal_comparing_all(spark, odd_dir, sf0001):
    for folder in (odd_dir, sf0001):
        t = TableSet(spark, folder)
        linked = {r.gvkey for r in t.link_table.collect() if r.linktype[:1] == "L" and r.linkprim in "CP" and r.lpermno is not None}
        companies, securities, want = defaultdict(set), defaultdict(set), {}
        for r in t.fundamentals.select("gvkey", "conm").distinct().collect():
            if r.gvkey not in linked:
                companies[r.gvkey].add(plainly(r.conm))
        for r in t.name_history.where("comnam is not null").select("permno", "comnam").distinct().collect():
            securities[r.permno].add(plainly(r.comnam))
        for company, own in companies.items():
            scores = {p: max(alike(a, b) for a in own for b in other) for p, other in securities.items()}
            best = max(scores.values(), default=0)
            want |= {(company, p): s for p, s in scores.items() if s == best >= 0.7}
        assert {(r.gvkey, r.permno): r.score for r in su.unlinked_company_matches(spark, folder).collect()} == pytest.approx(want)


def plain_matches(trades):
    """Two queues per dealer, matched front to front; ``trades`` are (dealer, time, id, direction, cents)."""
    queues = defaultdict(lambda: {"RECEIVED": [], "DELIVERED": []})
    for dealer, _, trade, direction, cents in sorted(trades):
        queues[dealer][direction].append([trade, cents])
    found = []
    for dealer, q in queues.items():
        i = j = 0
        while i < len(q["RECEIVED"]) and j < len(q["DELIVERED"]):
            r, d = q["RECEIVED"][i], q["DELIVERED"][j]
            amount = min(r[1], d[1])
            found.append((dealer, r[0], d[0], amount))
            r[1], d[1] = r[1] - amount, d[1] - amount
            i, j = i + (r[1] == 0), j + (d[1] == 0)
    return sorted(found)


def test_first_in_first_out_example(spark):
    rows = [(1, 5, " received", 5.0), (2, 5, "Received", 3.0), (3, 5, "DELIVERED", 2.0), (4, 5, "DELIVERED", 4.0), (5, 5, "DELIVERED", 9.0),
            (6, 5, "DELIVERED", None), (7, 5, "DELIVERED", float("nan")), (8, 5, "DELIVERED", 0.001), (9, 5, None, 5.0), (5, 5, "DELIVERED", 9.0), (10, 6, "RECEIVED", 1.0)]
    raw = spark.createDataFrame([(i, d, D(2020, 1, 1 + i), s, a) for i, d, s, a in rows],
                                "trade_id long, dealer_id long, day date, trade_direction string, start_leg_amount double").withColumn("trade_ts", F.col("day").cast("timestamp_ntz"))
    assert sorted(map(tuple, R.fifo_matches(raw).collect())) == [(5, 1, 3, 2.0), (5, 1, 4, 3.0), (5, 2, 4, 1.0), (5, 2, 5, 2.0)]
    assert R.fifo_matches(raw.limit(0)).count() == 0


def test_matches_equal_two_queues(spark, odd_dir):
    trades = {}
    for r in TableSet(spark, odd_dir).repo_trades.collect():
        side, amount = (r.trade_direction or "").strip().upper(), r.start_leg_amount
        if side in R.DIRECTIONS and amount is not None and math.isfinite(amount) and round(amount, 2) > 0:
            trades[r.trade_id] = (r.dealer_id, r.trade_ts, r.trade_id, side, int(Decimal(repr(amount)).quantize(Decimal("0.01")) * 100))
    got = sorted((r.dealer_id, r.received_trade_id, r.delivered_trade_id, round(r.amount * 100)) for r in rp.repo_fifo_matches(spark, odd_dir).collect())
    assert got == plain_matches(trades.values()) and len(got) > 1000


def test_timeline_equals_each_day(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    last = D.max
    names, links, stays = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in t.name_history.collect():
        names[r.permno].add((r.namedt, r.nameendt, (r.comnam, r.shrcd, r.exchcd)))
    for r in t.link_table.collect():
        if r.linktype[:1] == "L" and r.linkprim in "CP" and r.lpermno is not None:
            links[r.lpermno].add((r.linkdt, r.linkenddt or last, r.gvkey))
    for r in t.membership.collect():
        stays[r.permno].add((r.mbrstartdt, r.mbrenddt or last, r.indno))

    def on(permno, day):
        spells = sorted((s[0], s) for s in names[permno] if s[0] <= day <= s[1])
        state = (spells[-1][1][2] if spells else (None, None, None), *(sorted({s[2] for s in x[permno] if s[0] <= day <= s[1]}) for x in (links, stays)))
        return state if spells or state[1] or state[2] else None

    found = defaultdict(dict)
    for r in su.security_timeline(spark, odd_dir).collect():
        found[r.permno][r.valid_from] = (r.valid_to or last, ((r.comnam, r.shrcd, r.exchcd), r.gvkeys, r.indnos))
    assert set(found) == {p for x in (names, links, stays) for p in x if any(s[0] <= s[1] for s in x[p])}
    day = dt.timedelta(1)
    for permno, own in found.items():
        edges = {d for x in (names, links, stays) for s in x[permno] for e in s[:2] for d in ((e, e + day) if e < last else (e,))}
        for at in edges:  # nothing changes between two edges
            here = [state for first, (end, state) in own.items() if first <= at <= end]
            assert here == ([on(permno, at)] if on(permno, at) else []), (permno, at)
        for first, (end, state) in own.items():
            assert on(permno, first - day) != state and (end == last or on(permno, end + day) != state)


def test_timeline_joins_equal_neighbours(spark):
    names = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 31), "A", 10, None), (1, D(2020, 2, 1), D(2020, 2, 9), "A", 10, None)],
                                  "permno long, namedt date, nameendt date, comnam string, shrcd int, exchcd int")
    links = spark.createDataFrame([("g", 1, "LC", "P", D(2020, 2, 5), None)], "gvkey string, lpermno long, linktype string, linkprim string, linkdt date, linkenddt date")
    stays = spark.createDataFrame([(1, 7, D(2020, 3, 2), D(2020, 3, 1))], "permno long, indno long, mbrstartdt date, mbrenddt date")
    assert sorted(map(tuple, security_timeline(names, links, stays).collect()), key=str) == [
        (1, D(2020, 1, 1), D(2020, 2, 4), "A", 10, None, [], []), (1, D(2020, 2, 10), None, None, None, None, ["g"], []),
        (1, D(2020, 2, 5), D(2020, 2, 9), "A", 10, None, ["g"], [])]


def plain_median(rows):
    """Rate at half of the amount: rows sit at the middle of their amount, and rates between two rows lie on a line."""
    rows, total, run, places = sorted(rows), sum(w for _, w in rows), 0.0, []
    for rate, amount in rows:
        run += amount
        places.append(((run - amount / 2) / total, rate))
    after = next((i for i, (p, _) in enumerate(places) if p >= 0.5), len(places) - 1)
    (p1, r1), (p0, r0) = places[after], places[max(after - 1, 0)]
    return r1 if after == 0 or p1 < 0.5 else r0 + (0.5 - p0) / (p1 - p0) * (r1 - r0)


def test_the_caller_sets_the_number_of_ranges(spark):
    rows = spark.range(100).select((F.col("id") % 2).alias("g"), "id")
    totals = running_totals(rows, ["g"], ["id"], {"n": F.lit(1)}, tasks=3)
    assert totals.rdd.getNumPartitions() == 3
    assert {r._cum_n - r.id // 2 for r in totals.collect()} == {1}


def test_trailing_median_equals_sorting_each_window(spark, odd_dir):
    by_day = defaultdict(lambda: defaultdict(dict))
    for r in TableSet(spark, odd_dir).repo_trades.collect():
        by_day[r.collateral_type][r.trade_ts.date()][r.trade_id] = (r.rate, r.start_leg_amount)
    rows = {(r.collateral_type, r.day): r for r in rp.trailing_median_rate(spark, odd_dir).collect()}
    assert len(rows) == sum(map(len, by_day.values()))
    for kind, own in by_day.items():
        days = sorted(own)
        for i, day in enumerate(days[:120]):
            window = [x for d in days[max(i - 4, 0):i + 1] for x in own[d].values()]
            window = [(r, w) for r, w in window if r is not None and not math.isnan(r) and w is not None and w > 0]
            got = rows[kind, day]
            assert got.n_trades == len(window)
            assert got.median_rate == (pytest.approx(plain_median(window)) if window and i >= 4 else None)


def test_dealers_by_span_are_close(spark, sf0001, out_dir):
    dealers, reports = defaultdict(set), defaultdict(int)
    for r in TableSet(spark, sf0001).repo_trades.select("trade_ts", "dealer_id").collect():
        dealers[r.trade_ts.date()].add(r.dealer_id)
        reports[r.trade_ts.date()] += 1
    rows = rp.distinct_dealers_by_span(spark, sf0001, out_dir=out_dir).collect()
    assert len(rows) == 3 * len(dealers)
    for r in rows[::7]:
        days = [r.first_day + dt.timedelta(i) for i in range((r.last_day - r.first_day).days + 1)]
        exact = len(set().union(*(dealers.get(d, set()) for d in days)))
        assert r.n_reports == sum(reports.get(d, 0) for d in days)
        assert math.floor(0.95 * exact) <= r.n_dealers_approx <= math.ceil(1.05 * exact)


def test_dealers_of_odd_spans(spark):
    raw = spark.createDataFrame([(d, k) for d, k in ((1, 1), (1, 1), (3, 2), (3, 1), (9, 3))], "d int, dealer_id long").withColumn(
        "trade_ts", F.make_date(F.lit(2020), F.lit(1), F.col("d")).cast("timestamp_ntz"))
    day = lambda n: D(2020, 1, n)
    spans = spark.createDataFrame([(day(1), day(3)), (day(1), day(3)), (day(4), day(8)), (day(9), day(9)), (day(2), day(1)), (day(1), day(9)), (None, day(1))],
                                  "first_day date, last_day date")
    got = sorted(map(tuple, R.dealers_by_span(R.daily_dealer_summaries(raw), spans, 9).collect()))
    assert got == [(day(1), day(3), 4, 2), (day(1), day(9), 5, 3), (day(4), day(8), 0, 0), (day(9), day(9), 1, 1)]


def test_trades_are_counted_at_every_frequency(spark, sf0001):
    saturday = dt.datetime(2020, 2, 29, 13, 45, 12, 123456)
    raw = spark.createDataFrame([(1, saturday, 5.0), (1, saturday, 5.0), (2, saturday, None)], "trade_id long, trade_ts timestamp_ntz, start_leg_amount double")
    got = {r.frequency: r.period for r in R.trades_by_frequency(raw, rp.COUNTED_FREQUENCIES).where("n_trades = 2 and total_amount = 5").collect()}
    midnight = {"B": (2, 28), "D": (2, 29), "W": (3, 1), "ME": (2, 29), "Q": (3, 31), "A": (12, 31), "MS": (2, 1), "QS": (1, 1), "AS": (1, 1),
                "BM": (2, 28), "BQ": (3, 31), "BA": (12, 31), "BMS": (2, 3), "BQS": (1, 1), "BAS": (1, 1)}
    cut = saturday.replace
    assert got == {k: dt.datetime(2020, *v) for k, v in midnight.items()} | {
        "H": cut(minute=0, second=0, microsecond=0), "T": cut(second=0, microsecond=0), "S": cut(microsecond=0), "L": cut(microsecond=123000), "U": saturday}
    assert R.trades_by_frequency(raw, ["us"], 3).rdd.getNumPartitions() == 3, "short periods are counted where their trades are"
    sums = rp.trades_by_frequency(spark, sf0001).groupBy("frequency").agg(F.sum("n_trades").alias("n")).collect()
    assert len(sums) == 20 and len({r.n for r in sums}) == 1
