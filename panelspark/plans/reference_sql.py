"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a plain, unoptimised statement of one job's result over views
named like the source tables. The test suite runs it in DuckDB on the same
Parquet files and compares it with the Spark job, row for row.
"""

from __future__ import annotations

# The security panel with the default window (1965-01-29 .. 2022-12-31, one
# warm-up month before the start).
SECURITY_PANEL_SQL = """
WITH s AS (
  SELECT DISTINCT date, permno, permco, ret, retx, prc, altprc, vol, shrout, cfacshr, cfacpr
  FROM stock_month
  WHERE date >= DATE '1964-12-29' AND date <= DATE '2022-12-31'
), named AS (
  SELECT s.*, n.namedt, n.comnam, n.shrcd, n.exchcd, n.shrcls, n.naics, n.siccd,
         row_number() OVER (PARTITION BY s.permno, s.date ORDER BY n.namedt DESC) AS rn
  FROM s JOIN name_history n ON s.permno = n.permno AND s.date BETWEEN n.namedt AND n.nameendt
), kept AS (
  SELECT * FROM named WHERE rn = 1 AND shrcd IN (10, 11, 20, 21, 40, 41, 70, 71, 73)
), withd AS (
  SELECT k.*, d.dlstcd, d.dlret AS dlret0, d.dlretx AS dlretx0
  FROM kept k LEFT JOIN delistings d
    ON d.permno = k.permno AND date_trunc('month', d.dlstdt) = date_trunc('month', k.date)
), imp AS (
  SELECT *,
    CASE WHEN dlret0 IS NOT NULL THEN dlret0
         WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -0.3
         WHEN dlstcd >= 200 THEN -1.0 END AS dlret,
    CASE WHEN dlretx0 IS NOT NULL THEN dlretx0
         WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -0.3
         WHEN dlstcd >= 200 THEN -1.0 END AS dlretx
  FROM withd
)
SELECT date, permno, permco, shrcd, exchcd, comnam, shrcls,
       coalesce(ret, dlret) AS ret, coalesce(retx, dlretx) AS retx, dlret, dlretx, dlstcd,
       prc, altprc, vol, shrout * 1000 AS shrout, cfacshr, cfacpr, naics, siccd,
       shrout * 1000 * cfacshr AS adj_shrout,
       CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END AS adj_prc,
       CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END * (shrout * 1000 * cfacshr) AS market_cap
FROM imp
"""


def _with_panel(body: str) -> str:
    return f"WITH panel AS ({SECURITY_PANEL_SQL})\n{body}"


EQUAL_WEIGHTED_INDEX_SQL = _with_panel("""
SELECT date, avg(ret) AS ewretd, avg(retx) AS ewretx, count(*) AS totcnt FROM panel GROUP BY date
""")

_LAGGED_CAP = """
lagged AS (
  SELECT p.*, shrout * altprc AS cap,
    CASE WHEN lag(year(date) * 12 + month(date)) OVER w = year(date) * 12 + month(date) - 1
         THEN lag(shrout * altprc) OVER w END AS lag_cap
  FROM panel p WINDOW w AS (PARTITION BY permno ORDER BY date)
)"""

VALUE_WEIGHTED_INDEX_SQL = _with_panel(f""", {_LAGGED_CAP.strip()}
SELECT date,
  sum(CASE WHEN lag_cap IS NOT NULL AND ret IS NOT NULL THEN lag_cap * ret END)
    / nullif(sum(CASE WHEN lag_cap IS NOT NULL AND ret IS NOT NULL THEN lag_cap END), 0) AS vwretd,
  sum(CASE WHEN lag_cap IS NOT NULL AND retx IS NOT NULL THEN lag_cap * retx END)
    / nullif(sum(CASE WHEN lag_cap IS NOT NULL AND retx IS NOT NULL THEN lag_cap END), 0) AS vwretx,
  sum(cap) AS totval
FROM lagged WHERE date > (SELECT min(date) FROM panel) GROUP BY date
""")

EXCHANGE_MARKET_INDICES_SQL = _with_panel(f""", {_LAGGED_CAP.strip()}
SELECT exchcd, date,
  sum(CASE WHEN lag_cap IS NOT NULL AND ret IS NOT NULL THEN lag_cap * ret END)
    / nullif(sum(CASE WHEN lag_cap IS NOT NULL AND ret IS NOT NULL THEN lag_cap END), 0) AS vwretd,
  sum(CASE WHEN lag_cap IS NOT NULL AND retx IS NOT NULL THEN lag_cap * retx END)
    / nullif(sum(CASE WHEN lag_cap IS NOT NULL AND retx IS NOT NULL THEN lag_cap END), 0) AS vwretx,
  sum(cap) AS totval, avg(ret) AS ewretd, avg(retx) AS ewretx, count(*) AS totcnt
FROM lagged WHERE date > (SELECT min(date) FROM panel) GROUP BY exchcd, date
""")

MARKET_INDEX_COMPARISON_SQL = f"""
WITH vw AS ({VALUE_WEIGHTED_INDEX_SQL}), ew AS ({EQUAL_WEIGHTED_INDEX_SQL})
SELECT i.caldt AS date, i.vwretd, i.vwretx, i.ewretd, i.ewretx, i.totval, i.totcnt,
       vw.vwretd AS vwretd_manual, vw.vwretx AS vwretx_manual, vw.totval AS totval_manual,
       ew.ewretd AS ewretd_manual, ew.ewretx AS ewretx_manual, ew.totcnt AS totcnt_manual
FROM index_series i
JOIN vw ON date_trunc('month', vw.date) = date_trunc('month', i.caldt)
JOIN ew ON date_trunc('month', ew.date) = date_trunc('month', i.caldt)
"""

ADJUSTED_MARKET_CAP_SQL = """
SELECT permno, date, shrout * 1000 * cfacshr AS adj_shrout,
       CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END AS adj_prc,
       CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END * shrout * 1000 * cfacshr AS market_cap
FROM (SELECT DISTINCT * FROM stock_month)
"""

_STOCK_WITH_DELISTING = """
WITH s AS (SELECT DISTINCT * FROM stock_month),
sd AS (
  SELECT s.*, d.dlstcd, d.dlret, d.dlretx FROM s LEFT JOIN delistings d
    ON d.permno = s.permno AND date_trunc('month', d.dlstdt) = date_trunc('month', s.date)
)"""

DELISTING_RETURNS_SQL = _STOCK_WITH_DELISTING + """, imp AS (
  SELECT permno, date, dlstcd, ret, retx,
    CASE WHEN dlret IS NOT NULL THEN dlret
         WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -0.3
         WHEN dlstcd >= 200 THEN -1.0 END AS dlret,
    CASE WHEN dlretx IS NOT NULL THEN dlretx
         WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -0.3
         WHEN dlstcd >= 200 THEN -1.0 END AS dlretx
  FROM sd
)
SELECT permno, date, dlstcd, dlret, dlretx, coalesce(ret, dlret) AS ret, coalesce(retx, dlretx) AS retx FROM imp
"""

DELISTING_RETURNS_ADDITIVE_SQL = _STOCK_WITH_DELISTING + """
SELECT permno, date, coalesce(dlret, 0) AS dlret_filled,
  CASE WHEN ret IS NOT NULL THEN ret + coalesce(dlret, 0)
       WHEN coalesce(dlret, 0) <> 0 THEN coalesce(dlret, 0) END AS ret_adj,
  retx
FROM sd
"""

POINT_IN_TIME_NAMES_SQL = """
SELECT s.date, s.permno, s.ret, s.prc, n.namedt, n.comnam, n.shrcd, n.exchcd
FROM stock_month s LEFT JOIN name_history n
  ON s.permno = n.permno AND s.date BETWEEN n.namedt AND n.nameendt
"""

DELISTING_MONTH_MATCH_SQL = """
SELECT s.date, s.permno, s.ret, d.dlstdt, d.dlstcd, d.dlret, d.dlretx
FROM stock_month s LEFT JOIN delistings d
  ON d.permno = s.permno AND date_trunc('month', d.dlstdt) = date_trunc('month', s.date)
"""

STOCK_ROWS_WITHOUT_NAMES_SQL = """
SELECT s.permno, s.date, s.ret FROM stock_month s
WHERE NOT EXISTS (SELECT 1 FROM name_history n
                  WHERE n.permno = s.permno AND s.date BETWEEN n.namedt AND n.nameendt)
"""

MEMBERSHIP_ORPHANS_SQL = """
SELECT permno, indno, mbrstartdt, mbrenddt, 'unknown_permno' AS reason FROM membership m
WHERE NOT EXISTS (SELECT 1 FROM stock_month s WHERE s.permno = m.permno)
UNION ALL
SELECT permno, indno, mbrstartdt, mbrenddt, 'reversed_dates' AS reason FROM membership
WHERE mbrenddt < mbrstartdt
"""

PANEL_KEY_CHECK_SQL = """
SELECT permno, date, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_month x WHERE x.permno = g.permno AND x.date = g.date)) AS n_distinct_rows
FROM stock_month g GROUP BY permno, date HAVING count(*) >= 2
"""

NAME_SPELL_CONTINUITY_SQL = """
SELECT * FROM (
  SELECT permno, namedt, nameendt, lead(namedt) OVER (PARTITION BY permno ORDER BY namedt) AS next_namedt,
         CAST(date_diff('day', nameendt, lead(namedt) OVER (PARTITION BY permno ORDER BY namedt)) - 1 AS INTEGER) AS gap_days
  FROM name_history
) WHERE next_namedt IS NOT NULL AND gap_days <> 0
"""

MONTHLY_GRID_FILL_SQL = """
WITH s AS (SELECT DISTINCT permno, date, ret FROM stock_month),
b AS (SELECT permno, min(date_trunc('month', date))::DATE AS lo, max(date_trunc('month', date))::DATE AS hi FROM s GROUP BY permno),
g AS (SELECT permno, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT g.permno, g.month, s.date, s.ret, s.date IS NOT NULL AS present
FROM g LEFT JOIN s ON s.permno = g.permno AND date_trunc('month', s.date) = g.month
"""

CUMULATIVE_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT permno, date, ret FROM stock_month)
SELECT permno, date, ret,
  CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER (PARTITION BY permno ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 0.0 END AS growth
FROM s
"""

CALENDAR_LAG_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT permno, date, ret, year(date) * 12 + month(date) AS m FROM stock_month),
mx AS (SELECT max(m) AS m FROM s),
obs AS (
  SELECT a.permno, a.date, a.ret, b.ret AS L1_ret FROM s a LEFT JOIN s b ON b.permno = a.permno AND b.m = a.m - 1
),
added AS (
  SELECT a.permno, last_day(make_date(CAST((a.m + 1 - 1) // 12 AS INTEGER), CAST((a.m) % 12 + 1 AS INTEGER), 1)) AS date,
         CAST(NULL AS DOUBLE) AS ret, a.ret AS L1_ret
  FROM s a WHERE a.m + 1 <= (SELECT m FROM mx)
    AND NOT EXISTS (SELECT 1 FROM s b WHERE b.permno = a.permno AND b.m = a.m + 1)
)
SELECT * FROM (SELECT * FROM obs UNION ALL SELECT * FROM added) WHERE ret IS NOT NULL OR L1_ret IS NOT NULL
"""

ROW_LAG_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT permno, date, ret FROM stock_month)
SELECT permno, date, ret, lag(ret) OVER (PARTITION BY permno ORDER BY date) AS L1_ret FROM s
"""

DATE_CALENDAR_COLUMNS_SQL = """
SELECT date,
  (date_trunc('quarter', date) - INTERVAL 1 DAY)::DATE AS prev_quarter_end,
  (date_trunc('quarter', date) + INTERVAL 3 MONTH)::DATE AS next_quarter_start,
  last_day(date) AS month_end,
  last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH)::DATE AS quarter_end,
  month(date) IN (3, 6, 9, 12) AS is_rebalance_month
FROM (SELECT DISTINCT date FROM stock_month)
"""

QUARTER_CALENDAR_SQL = """
WITH b AS (SELECT (date_trunc('quarter', min(date)) - INTERVAL 3 MONTH)::DATE AS lo,
                  date_trunc('quarter', max(date))::DATE AS hi FROM stock_month),
q AS (SELECT unnest(generate_series(lo, hi, INTERVAL 3 MONTH))::DATE AS quarter_start FROM b)
SELECT last_day(quarter_start + INTERVAL 2 MONTH)::DATE AS quarter_end, quarter_start FROM q
"""

TOP_CAPS_ON_DATE_SQL = _with_panel("""
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, permno) AS INTEGER) AS rank, permno, date, market_cap
FROM panel WHERE date = (SELECT max(date) FROM panel) AND market_cap IS NOT NULL
ORDER BY market_cap DESC, permno LIMIT 10
""")

SECURITY_COUNTS_BY_MONTH_SQL = """
SELECT date, count(DISTINCT permno) AS n_securities, count(*) AS n_rows FROM stock_month GROUP BY date
"""

SHARE_CODE_FREQUENCIES_SQL = """
WITH c AS (SELECT shrcd, count(*) AS n FROM name_history GROUP BY shrcd),
f AS (SELECT shrcd, n, 100.0 * n / sum(n) OVER () AS freq FROM c)
SELECT shrcd, n, freq, sum(freq) OVER (ORDER BY n DESC, shrcd ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_freq FROM f
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'stock_month' AS table_name, count(*) AS n_rows FROM stock_month
UNION ALL SELECT 'name_history', count(*) FROM name_history
UNION ALL SELECT 'delistings', count(*) FROM delistings
UNION ALL SELECT 'membership', count(*) FROM membership
UNION ALL SELECT 'index_series', count(*) FROM index_series
UNION ALL SELECT 'fundamentals', count(*) FROM fundamentals
UNION ALL SELECT 'security_month', count(*) FROM security_month
UNION ALL SELECT 'link_table', count(*) FROM link_table
UNION ALL SELECT 'repo_trades', count(*) FROM repo_trades
"""

CUSIP_CHECK_DIGITS_SQL = """
WITH c AS (SELECT DISTINCT cusip FROM stock_month WHERE cusip IS NOT NULL),
v AS (
  SELECT cusip,
    list_sum(list_transform(range(1, 9), lambda i:
      ((strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#', substr(cusip, i, 1)) - 1) * CASE WHEN i % 2 = 0 THEN 2 ELSE 1 END) // 10
      + ((strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#', substr(cusip, i, 1)) - 1) * CASE WHEN i % 2 = 0 THEN 2 ELSE 1 END) % 10
    )) AS s
  FROM c WHERE regexp_full_match(cusip, '[0-9A-Z*@#]{8}')
)
SELECT c.cusip, CAST((10 - v.s % 10) % 10 AS INTEGER) AS check_digit,
       c.cusip || CAST((10 - v.s % 10) % 10 AS VARCHAR) AS cusip9
FROM c LEFT JOIN v ON v.cusip = c.cusip
"""

LEAVE_ONE_OUT_CAPS_SQL = _with_panel("""
SELECT permno, date, CAST(siccd // 100 AS INTEGER) AS industry, market_cap,
  sum(market_cap) OVER (PARTITION BY date, siccd // 100) - market_cap AS peer_cap
FROM panel
""")

_MEMBERS = """
members AS (
  SELECT DISTINCT m.indno, p.permno, p.date, p.market_cap, p.prc, p.shrout
  FROM panel p JOIN membership m ON m.permno = p.permno
   AND p.date >= m.mbrstartdt AND p.date <= coalesce(m.mbrenddt, DATE '9999-12-31')
)"""

MEMBER_PANEL_ROWS_SQL = _with_panel(f""", {_MEMBERS.strip()}
SELECT indno, permno, date, market_cap FROM members
""")

_STUDY = """
dates AS (SELECT DISTINCT date FROM panel WHERE date BETWEEN DATE '1990-01-31' AND DATE '2023-12-29'),
grid AS (SELECT i.indno, d.date FROM (SELECT DISTINCT indno FROM membership) i, dates d)"""

MEMBER_MARKET_CAP_SQL = _with_panel(f""", {_MEMBERS.strip()}, {_STUDY.strip()}
SELECT g.indno, g.date, coalesce(sum(m.market_cap), 0.0) AS sp500_market_cap, count(m.permno) AS n_constituents
FROM grid g LEFT JOIN members m ON m.indno = g.indno AND m.date = g.date
GROUP BY g.indno, g.date
""")

_WEIGHTS = """
wm AS (
  SELECT indno, date, permno, abs(prc) * shrout AS cap FROM members
  WHERE date BETWEEN DATE '1990-01-31' AND DATE '2023-12-29'
),
weights AS (
  SELECT indno, date, permno, cap, cap / nullif(sum(cap) OVER (PARTITION BY indno, date), 0) AS weight FROM wm
)"""

MEMBER_WEIGHTS_SQL = _with_panel(f""", {_MEMBERS.strip()}, {_WEIGHTS.strip()}
SELECT indno, date, permno, cap, weight FROM weights
""")

_CALENDAR = """
cal0 AS (
  SELECT date, CASE WHEN month(date) IN (3, 6, 9, 12) OR date = (SELECT min(date) FROM dates) THEN date END AS reb
  FROM dates
),
cal AS (
  SELECT date, max(reb) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rebalance_date
  FROM cal0
)"""

REBALANCED_WEIGHTS_SQL = _with_panel(f""", {_MEMBERS.strip()}, {_WEIGHTS.strip()}, {_STUDY.strip()}, {_CALENDAR.strip()}
SELECT w.indno, c.date, w.permno, c.rebalance_date, w.weight
FROM cal c JOIN weights w ON w.date = c.rebalance_date AND w.weight IS NOT NULL
""")

_METHOD_B = f"""{_MEMBERS.strip()}, {_WEIGHTS.strip()}, {_STUDY.strip()}, {_CALENDAR.strip()},
held AS (
  SELECT w.indno, c.date, w.permno, w.weight
  FROM cal c JOIN weights w ON w.date = c.rebalance_date AND w.weight IS NOT NULL
),
prev AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM dates),
contrib AS (
  SELECT h.indno, p.date, sum(h.weight * coalesce(x.retx, 0)) AS r
  FROM prev p JOIN held h ON h.date = p.prev_date
  LEFT JOIN panel x ON x.permno = h.permno AND x.date = p.date
  GROUP BY h.indno, p.date
),
method_b AS (
  SELECT g.indno, g.date,
    CASE WHEN g.date = (SELECT min(date) FROM dates) THEN NULL ELSE coalesce(c.r, 0.0) END AS ret_approx_B
  FROM grid g LEFT JOIN contrib c ON c.indno = g.indno AND c.date = g.date
)"""

MEMBERSHIP_INDEX_METHOD_B_SQL = _with_panel(f""", {_METHOD_B}
SELECT indno, date, ret_approx_B FROM method_b
""")

INDEX_RETURN_ATTRIBUTION_SQL = _with_panel(f""", {_METHOD_B},
growth AS (
  SELECT indno, date, coalesce(product(1 + coalesce(ret_approx_B, 0)) OVER (
      PARTITION BY indno, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS growth,
    product(1 + coalesce(ret_approx_B, 0)) OVER (PARTITION BY indno, year(date)) - 1 AS index_return
  FROM method_b
)
SELECT h.indno, year(p.date)::INT AS year, floor(x.siccd / 100)::INT AS industry, count(DISTINCT h.permno) AS n_securities,
  sum(g.growth * h.weight * coalesce(x.retx, 0)) AS contribution, min(g.index_return) AS index_return
FROM prev p JOIN held h ON h.date = p.prev_date
JOIN panel x ON x.permno = h.permno AND x.date = p.date
JOIN growth g ON g.indno = h.indno AND g.date = p.date
GROUP BY ALL
""")

_METHOD_A = f"""
mcap AS (
  SELECT g.indno, g.date, coalesce(sum(m.market_cap), 0.0) AS sp500_market_cap, count(m.permno) AS n_constituents
  FROM grid g LEFT JOIN members m ON m.indno = g.indno AND m.date = g.date GROUP BY g.indno, g.date
),
aj AS (
  SELECT c.*, i.spindx, i.sprtrn FROM mcap c JOIN index_series i
    ON date_trunc('month', i.caldt) = date_trunc('month', c.date)
),
a1 AS (
  SELECT *, sp500_market_cap / nullif(first_value(sp500_market_cap) OVER w, 0) * first_value(spindx) OVER w AS sp500_market_cap_norm,
    sp500_market_cap / nullif(lag(sp500_market_cap) OVER w, 0) - 1 AS ret_approx_A,
    product(1 + sprtrn) OVER (PARTITION BY indno ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sp500_cumret
  FROM aj WINDOW w AS (PARTITION BY indno ORDER BY date)
),
method_a AS (
  SELECT indno, date, spindx, sprtrn, sp500_market_cap, n_constituents, sp500_market_cap_norm, ret_approx_A,
    CASE WHEN ret_approx_A IS NOT NULL THEN product(1 + ret_approx_A) OVER (PARTITION BY indno ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumret_approx_A,
    sp500_cumret
  FROM a1
)"""

MEMBERSHIP_INDEX_METHOD_A_SQL = _with_panel(f""", {_MEMBERS.strip()}, {_STUDY.strip()}, {_METHOD_A.strip()}
SELECT * FROM method_a
""")

MEMBERSHIP_INDEX_APPROXIMATIONS_SQL = _with_panel(f""", {_METHOD_B}, {_METHOD_A.strip()}
SELECT a.indno, a.date, a.n_constituents, a.spindx, a.sprtrn, a.sp500_market_cap, a.sp500_market_cap_norm,
       a.ret_approx_A, a.cumret_approx_A, a.sp500_cumret, b.ret_approx_B
FROM method_a a JOIN method_b b ON a.indno = b.indno AND a.date = b.date
""")

MEMBERS_ON_DATE_SQL = """
SELECT * FROM membership
WHERE mbrstartdt <= DATE '2019-03-01' AND (mbrenddt IS NULL OR mbrenddt >= DATE '2019-03-01')
"""

PRIMARY_LINKS_SQL = """
SELECT gvkey, lpermno AS permno, linktype, linkprim, linkdt, linkenddt FROM link_table
WHERE substr(linktype, 1, 1) = 'L' AND linkprim IN ('C', 'P')
"""

LINK_COVERAGE_STATS_SQL = """
WITH l AS (SELECT DISTINCT permno AS k FROM stock_month),
r AS (SELECT DISTINCT lpermno AS k FROM link_table),
c AS (SELECT
  (SELECT count(*) FROM (SELECT k FROM l UNION SELECT k FROM r)) AS n_union,
  (SELECT count(*) FROM l WHERE EXISTS (SELECT 1 FROM r WHERE r.k IS NOT DISTINCT FROM l.k)) AS n_intersection,
  (SELECT count(*) FROM l) AS n_left, (SELECT count(*) FROM r) AS n_right)
SELECT n_union, n_intersection, n_union - n_intersection AS n_union_minus_intersection,
  n_intersection / nullif(n_union, 0) AS intersection_over_union, n_left, n_right,
  n_left - n_intersection AS n_left_minus_intersection, n_right - n_intersection AS n_right_minus_intersection,
  n_intersection / nullif(n_left, 0) AS intersection_over_left, n_intersection / nullif(n_right, 0) AS intersection_over_right
FROM c
"""

FUNDAMENTALS_WITH_PRICES_SQL = """
SELECT f.gvkey, f.datadate, f.tic, f.conm, f."at", f."lt", s.prccm, s.cshoq
FROM (SELECT DISTINCT * FROM fundamentals WHERE datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL') f
JOIN security_month s ON s.gvkey = f.gvkey AND s.datadate = f.datadate
"""

FUNDAMENTALS_BY_TICKERS_SQL = """
SELECT datadate, gvkey, tic FROM fundamentals
WHERE upper(trim(tic)) IN ('A', 'B', 'C', 'D', 'E', 'AB')
"""

FUNDAMENTALS_FORMAT_DIFFERENCE_SQL = """
SELECT gvkey, datadate, "at", "lt" FROM fundamentals l
WHERE datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL'
  AND NOT EXISTS (SELECT 1 FROM fundamentals r
    WHERE r.datafmt = 'SUMM_STD'
      AND r.gvkey IS NOT DISTINCT FROM l.gvkey AND r.datadate IS NOT DISTINCT FROM l.datadate
      AND r."at" IS NOT DISTINCT FROM l."at" AND r."lt" IS NOT DISTINCT FROM l."lt")
"""

QUARTERLY_LAST_SHARES_SQL = """
WITH q AS (SELECT *, date_trunc('quarter', datadate)::DATE AS qs FROM security_month),
b AS (SELECT gvkey, min(qs) AS lo, max(qs) AS hi FROM q GROUP BY gvkey),
g AS (SELECT gvkey, unnest(generate_series(lo, hi, INTERVAL 3 MONTH))::DATE AS qs FROM b),
v AS (SELECT gvkey, qs, arg_max(prccm, datadate) FILTER (WHERE prccm IS NOT NULL) AS prccm,
             arg_max(cshoq, datadate) FILTER (WHERE cshoq IS NOT NULL) AS cshoq FROM q GROUP BY gvkey, qs)
SELECT g.gvkey, last_day(g.qs + INTERVAL 2 MONTH)::DATE AS quarter_end, v.prccm, v.cshoq
FROM g LEFT JOIN v ON v.gvkey = g.gvkey AND v.qs = g.qs
"""

_TRADES = """
trades AS (
  SELECT trade_id, any_value(trade_ts) AS trade_ts, any_value(dealer_id) AS dealer_id,
         upper(trim(any_value(trade_direction))) AS trade_direction, any_value(collateral_type) AS collateral_type,
         CASE WHEN isnan(any_value(rate)) THEN NULL ELSE any_value(rate) END AS rate,
         any_value(start_leg_amount) AS start_leg_amount
  FROM repo_trades GROUP BY trade_id
)"""

WEIGHTED_AVERAGE_RATE_SQL = f"""WITH {_TRADES.strip()}
SELECT sum(rate * start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL)
         / nullif(sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL), 0) AS weighted_rate,
       count(*) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL) AS n_trades,
       sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL) AS total_amount
FROM trades
"""

GROUPED_WEIGHTED_AVERAGE_RATE_SQL = f"""WITH {_TRADES.strip()}
SELECT trade_direction,
  sum(rate * start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL)
    / nullif(sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL), 0) AS weighted_rate
FROM trades GROUP BY trade_direction
"""

WEIGHTED_AVERAGE_JOINBACK_SQL = f"""WITH {_TRADES.strip()},
g AS (SELECT collateral_type,
  sum(rate * start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL)
    / nullif(sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL), 0) AS group_rate
  FROM trades GROUP BY collateral_type)
SELECT t.trade_id, t.collateral_type, t.rate, g.group_rate, t.rate - g.group_rate AS spread
FROM trades t LEFT JOIN g ON g.collateral_type IS NOT DISTINCT FROM t.collateral_type
"""

GROUPED_WEIGHTED_STD_RATE_SQL = f"""WITH {_TRADES.strip()},
x AS (SELECT trade_direction, CASE WHEN start_leg_amount IS NOT NULL THEN rate END AS v,
             CASE WHEN rate IS NOT NULL THEN start_leg_amount END AS w FROM trades),
s AS (SELECT trade_direction, count(v) AS n, sum(w) AS wt, sum(w * v) / nullif(sum(w), 0) AS mu FROM x GROUP BY trade_direction),
d AS (SELECT x.trade_direction, sum(x.w * (x.v - s.mu) * (x.v - s.mu)) AS ss, any_value(s.n) AS n, any_value(s.wt) AS wt
      FROM x JOIN s ON s.trade_direction IS NOT DISTINCT FROM x.trade_direction GROUP BY x.trade_direction)
SELECT trade_direction,
  CASE WHEN wt <> 0 AND n > 1 THEN sqrt(ss / ((n - 1) / n * wt)) END AS weighted_std,
  CASE WHEN wt <> 0 AND n > 0 THEN sqrt(ss / (n / n * wt)) END AS weighted_std_pop
FROM d
"""

_WQ = """
wq_rows AS (
  SELECT {by} v, w,
    (sum(w) OVER (PARTITION BY {grp} ORDER BY v, w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - w / 2)
      / sum(w) OVER (PARTITION BY {grp}) AS p
  FROM ({src}) WHERE v IS NOT NULL AND w > 0
),
wq AS (
  SELECT {by} q.q,
    coalesce(
      max_by(v, p) FILTER (WHERE p <= q.q) + (q.q - max(p) FILTER (WHERE p <= q.q))
        * (min_by(v, p) FILTER (WHERE p >= q.q) - max_by(v, p) FILTER (WHERE p <= q.q))
        / nullif(min(p) FILTER (WHERE p >= q.q) - max(p) FILTER (WHERE p <= q.q), 0),
      CASE WHEN max(p) FILTER (WHERE p <= q.q) IS NULL THEN min_by(v, p) ELSE max_by(v, p) FILTER (WHERE p <= q.q) END
    ) AS quantile,
    count(*) AS n
  FROM wq_rows, (SELECT unnest({qs}) AS q) q
  GROUP BY {by} q.q
)"""

WEIGHTED_QUANTILES_RATE_SQL = f"""WITH {_TRADES.strip()}, {_WQ.format(by="", grp="1", src="SELECT rate AS v, start_leg_amount AS w FROM trades", qs="[0.0, 0.25, 0.5, 0.75, 1.0]").strip()}
SELECT qq.q, wq.quantile AS rate_quantile
FROM (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS q) qq LEFT JOIN wq ON wq.q = qq.q
"""

GROUPED_WEIGHTED_QUANTILES_SQL = f"""WITH {_TRADES.strip()}, {_WQ.format(by="dealer_id,", grp="dealer_id", src="SELECT dealer_id, rate AS v, start_leg_amount AS w FROM trades", qs="[0.25, 0.5, 0.75]").strip()}
SELECT d.dealer_id, qq.q, wq.quantile AS rate_quantile, coalesce(wq.n, 0) AS n_trades
FROM (SELECT DISTINCT dealer_id FROM trades) d CROSS JOIN (SELECT unnest([0.25, 0.5, 0.75]) AS q) qq
LEFT JOIN wq ON wq.dealer_id = d.dealer_id AND wq.q = qq.q
"""

DEALER_RUNNING_VOLUME_SQL = f"""WITH {_TRADES.strip()}
SELECT dealer_id, trade_id, trade_ts,
  row_number() OVER w AS trade_seq,
  sum(coalesce(start_leg_amount, 0)) OVER w AS running_amount
FROM trades WINDOW w AS (PARTITION BY dealer_id ORDER BY trade_ts, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_DAILY = """
daily AS (
  SELECT collateral_type, trade_ts::DATE AS day,
    sum(rate * start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL)
      / nullif(sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL), 0) AS daily_rate
  FROM trades GROUP BY collateral_type, trade_ts::DATE
)"""

ROLLING_MEAN_RATE_SQL = f"""WITH {_TRADES.strip()}, {_DAILY.strip()}
SELECT collateral_type, day, daily_rate,
  CASE WHEN count(daily_rate) OVER w = 5 THEN avg(daily_rate) OVER w END AS rolling_rate
FROM daily WINDOW w AS (PARTITION BY collateral_type ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

COLLATERAL_RATE_PIVOT_SQL = f"""WITH {_TRADES.strip()}, {_DAILY.strip()}
SELECT day,
  max(daily_rate) FILTER (WHERE collateral_type = 'UST') AS UST,
  max(daily_rate) FILTER (WHERE collateral_type = 'AGY') AS AGY,
  max(daily_rate) FILTER (WHERE collateral_type = 'MBS') AS MBS,
  max(daily_rate) FILTER (WHERE collateral_type = 'CORP') AS CORP,
  max(daily_rate) FILTER (WHERE collateral_type = 'EQ') AS EQ
FROM daily GROUP BY day
"""

LAST_RATE_RESAMPLE_SQL = f"""WITH {_TRADES.strip()},
b AS (SELECT min(trade_ts::DATE) AS lo, max(trade_ts::DATE) AS hi FROM trades),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
types AS (SELECT DISTINCT collateral_type FROM trades WHERE collateral_type IS NOT NULL),
v AS (SELECT collateral_type, trade_ts::DATE AS day, arg_max(rate, (trade_ts, trade_id)) FILTER (WHERE rate IS NOT NULL) AS last_rate
      FROM trades WHERE collateral_type IS NOT NULL GROUP BY collateral_type, trade_ts::DATE)
SELECT t.collateral_type, d.day, v.last_rate FROM types t CROSS JOIN days d
LEFT JOIN v ON v.collateral_type = t.collateral_type AND v.day = d.day
"""

PERIOD_LABELS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, trade_ts FROM repo_trades)
SELECT trade_id, date_trunc('hour', trade_ts) AS hour, trade_ts::DATE AS day,
  (trade_ts::DATE + CAST((7 - isodow(trade_ts::DATE)) AS INTEGER))::DATE AS week_end,
  date_trunc('month', trade_ts)::DATE AS month_start, last_day(trade_ts::DATE) AS month_end,
  CASE isodow(last_day(trade_ts::DATE)) WHEN 6 THEN last_day(trade_ts::DATE) - 1
       WHEN 7 THEN last_day(trade_ts::DATE) - 2 ELSE last_day(trade_ts::DATE) END AS bmonth_end,
  date_trunc('quarter', trade_ts)::DATE AS quarter_start,
  last_day(date_trunc('quarter', trade_ts)::DATE + INTERVAL 2 MONTH)::DATE AS quarter_end,
  date_trunc('year', trade_ts)::DATE AS year_start, make_date(year(trade_ts), 12, 31) AS year_end
FROM t
"""

INDEX_LEVEL_RETURNS_SQL = """
WITH f AS (SELECT caldt, spindx, vwindd,
  last_value(spindx IGNORE NULLS) OVER (ORDER BY caldt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fs,
  last_value(vwindd IGNORE NULLS) OVER (ORDER BY caldt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv
  FROM index_series)
SELECT caldt, spindx, fs / nullif(lag(fs) OVER (ORDER BY caldt), 0) - 1 AS spindx_ret,
       fv / nullif(lag(fv) OVER (ORDER BY caldt), 0) - 1 AS vwindd_ret
FROM f
"""

STOCK_MONTH_DESCRIBE_SQL = """
WITH l AS (
  SELECT unnest(['ret', 'retx', 'prc', 'altprc', 'vol', 'shrout', 'cfacshr', 'cfacpr']) AS column_name,
         unnest([ret, retx, prc, altprc, vol, shrout, cfacshr, cfacpr]) AS value
  FROM stock_month
)
SELECT column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM l GROUP BY column_name
"""

INDEX_SERIES_EXTRACT_SQL = """
SELECT * FROM index_series WHERE caldt BETWEEN DATE '1965-01-29' AND DATE '2022-12-31'
"""

MEMBERSHIP_SPELLS_EXTRACT_SQL = "SELECT * FROM membership"

CROSS_SECTION_RETURN_BANDS_SQL = _with_panel(f""", {_LAGGED_CAP.strip()},
{_WQ.format(by="date,", grp="date", src="SELECT date, ret AS v, lag_cap AS w FROM lagged", qs="[0.25, 0.5, 0.75]").strip()}
SELECT d.date,
  max(wq.quantile) FILTER (WHERE wq.q = 0.25) AS lower,
  max(wq.quantile) FILTER (WHERE wq.q = 0.5) AS median,
  max(wq.quantile) FILTER (WHERE wq.q = 0.75) AS upper,
  coalesce(max(wq.n), 0) AS n_weighted
FROM (SELECT DISTINCT date FROM panel WHERE date > (SELECT min(date) FROM panel)) d
LEFT JOIN wq ON wq.date = d.date GROUP BY d.date
""")

WEIGHTED_MEDIAN_BANDS_SQL = f"""WITH {_TRADES.strip()},
{_WQ.format(by="day,", grp="day", src="SELECT trade_ts::DATE AS day, rate AS v, start_leg_amount AS w FROM trades", qs="[0.25, 0.5, 0.75]").strip()},
days AS (SELECT DISTINCT trade_ts::DATE AS day FROM trades),
daily AS (
  SELECT d.day, max(wq.quantile) FILTER (WHERE wq.q = 0.25) AS lo, max(wq.quantile) FILTER (WHERE wq.q = 0.5) AS me,
         max(wq.quantile) FILTER (WHERE wq.q = 0.75) AS up
  FROM days d LEFT JOIN wq ON wq.day = d.day GROUP BY d.day
)
SELECT day,
  CASE WHEN count(lo) OVER w = 5 THEN avg(lo) OVER w * 100 END AS lower,
  CASE WHEN count(me) OVER w = 5 THEN avg(me) OVER w * 100 END AS median,
  CASE WHEN count(up) OVER w = 5 THEN avg(up) OVER w * 100 END AS upper
FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

_PEARSON = "CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"

MEMBERSHIP_INDEX_COMPARISON_SQL = f"""WITH ap AS ({MEMBERSHIP_INDEX_APPROXIMATIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY indno ORDER BY date) AS rn FROM ap)
SELECT indno, date, ret_approx_B - sprtrn AS gap_B, ret_approx_A - ret_approx_B AS gap_A_B,
  CASE WHEN ret_approx_B IS NOT NULL THEN product(1 + ret_approx_B) OVER run END AS cumret_approx_B,
  first_value(spindx) OVER (PARTITION BY indno ORDER BY date)
    * coalesce(product(1 + CASE WHEN rn > 1 THEN ret_approx_B END) OVER run, 1) AS level_approx_B
FROM r WINDOW run AS (PARTITION BY indno ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MEMBERSHIP_TRACKING_REPORT_SQL = f"""WITH ap AS ({MEMBERSHIP_INDEX_APPROXIMATIONS_SQL})
SELECT indno, count(*) AS n_months,
  {_PEARSON.format(a="sprtrn", b="ret_approx_A")} AS corr_A,
  {_PEARSON.format(a="sprtrn", b="ret_approx_B")} AS corr_B,
  abs(avg(ret_approx_A) - avg(sprtrn)) AS mean_gap_A, abs(avg(ret_approx_B) - avg(sprtrn)) AS mean_gap_B,
  min(n_constituents) AS min_constituents, max(n_constituents) AS max_constituents,
  max(cumret_approx_A) / ((DATE '2023-12-29' - DATE '1990-01-31') / 365.25) AS peak_cumret_A_per_year,
  max(sp500_cumret) / ((DATE '2023-12-29' - DATE '1990-01-31') / 365.25) AS peak_cumret_actual_per_year,
  arg_min(sp500_market_cap_norm / nullif(spindx, 0), date) AS first_level_ratio
FROM ap GROUP BY indno
"""

MARKET_INDEX_TRACKING_REPORT_SQL = f"""WITH c AS ({MARKET_INDEX_COMPARISON_SQL}),
l AS (
  SELECT date, totcnt, totcnt_manual, unnest(['vwretd', 'vwretx', 'ewretd', 'ewretx']) AS series,
         unnest([vwretd, vwretx, ewretd, ewretx]) AS pub,
         unnest([vwretd_manual, vwretx_manual, ewretd_manual, ewretx_manual]) AS man
  FROM c
),
p AS (
  SELECT *,
    CASE WHEN pub IS NOT NULL THEN product(1 + pub) OVER run END AS ppub,
    CASE WHEN man IS NOT NULL THEN product(1 + man) OVER run END AS pman
  FROM l WINDOW run AS (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT series,
  count(*) FILTER (WHERE pub IS NOT NULL AND man IS NOT NULL) AS n_months,
  avg(abs(pub - man)) AS mean_abs_error, max(abs(pub - man)) AS max_abs_error,
  count(*) FILTER (WHERE pub * man > 0) / count(*) AS sign_agreement,
  {_PEARSON.format(a="pub", b="man")} AS correlation,
  max(abs(ppub - pman)) / ((DATE '2022-12-31' - DATE '1965-01-29') / 365.25) AS max_cum_gap_per_year,
  max(abs(totcnt - totcnt_manual) / totcnt_manual) AS max_count_gap
FROM p GROUP BY series
"""

PUBLISHED_RETURN_CORRELATIONS_SQL = """
WITH l AS (
  SELECT unnest(['vwretd', 'vwretx', 'ewretd', 'ewretx', 'sprtrn']) AS series_a,
         unnest([vwretd, vwretx, ewretd, ewretx, sprtrn]) AS a, vwretd, vwretx, ewretd, ewretx, sprtrn
  FROM index_series
),
ll AS (
  SELECT series_a, a, unnest(['vwretd', 'vwretx', 'ewretd', 'ewretx', 'sprtrn']) AS series_b,
         unnest([vwretd, vwretx, ewretd, ewretx, sprtrn]) AS b FROM l
)
SELECT series_a, series_b,
  CASE WHEN series_a = series_b THEN CASE WHEN regr_sxx(a, a) > 0 THEN 1.0 END
       WHEN regr_sxx(a, b) > 0 AND regr_syy(a, b) > 0 THEN regr_sxy(a, b) / sqrt(regr_sxx(a, b) * regr_syy(a, b)) END AS correlation
FROM ll GROUP BY series_a, series_b
"""

_ON_TIME_TRADES = """
counted AS (
  SELECT DISTINCT trade_id, trade_ts, collateral_type,
         CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, start_leg_amount
  FROM repo_trades WHERE report_ts <= trade_ts + INTERVAL 3 DAY
)"""

REPO_DAILY_RATE_STREAM_SQL = f"""WITH {_ON_TIME_TRADES.strip()}
SELECT collateral_type, trade_ts::DATE AS day,
  sum(rate * start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL)
    / nullif(sum(start_leg_amount) FILTER (WHERE rate IS NOT NULL AND start_leg_amount IS NOT NULL), 0) AS weighted_rate,
  count(*) AS n_trades, sum(start_leg_amount) AS total_amount
FROM counted GROUP BY collateral_type, trade_ts::DATE
"""

REPO_HOURLY_LAST_RATE_STREAM_SQL = f"""WITH {_ON_TIME_TRADES.strip()}
SELECT collateral_type, date_trunc('hour', trade_ts) AS hour,
  arg_max(rate, (trade_ts, trade_id)) FILTER (WHERE rate IS NOT NULL) AS last_rate,
  count(*) AS n_trades, sum(start_leg_amount) AS total_amount
FROM counted GROUP BY collateral_type, date_trunc('hour', trade_ts)
"""

PANEL_UPSERT_STREAM_SQL = SECURITY_PANEL_SQL

LINKED_FUNDAMENTALS_PANEL_SQL = _with_panel("""
, pairs AS (
  SELECT p.permno, p.date, p.market_cap, l.gvkey
  FROM panel p LEFT JOIN link_table l
    ON l.lpermno = p.permno AND substr(l.linktype, 1, 1) = 'L' AND l.linkprim IN ('C', 'P')
   AND p.date >= l.linkdt AND p.date <= coalesce(l.linkenddt, DATE '9999-12-31')
), facts AS (
  SELECT DISTINCT gvkey, datadate, "at", "lt" FROM fundamentals
  WHERE datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL'
)
SELECT pr.permno, pr.date, pr.gvkey, f.datadate, f."at", f."lt", pr.market_cap
FROM pairs pr ASOF LEFT JOIN facts f ON f.gvkey = pr.gvkey AND pr.date >= f.datadate
""")

REPO_TRADES_INGEST_SQL = """
SELECT DISTINCT trade_id, trade_ts, report_ts, start_date, dealer_id, upper(trim(trade_direction)) AS trade_direction,
       collateral_type, tenor_days, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, start_leg_amount
FROM repo_trades WHERE upper(trim(trade_direction)) IN ('RECEIVED', 'DELIVERED')
"""

MARKET_INDEX_REFRESH_SQL = MARKET_INDEX_COMPARISON_SQL

REBALANCE_TURNOVER_SQL = _with_panel(f""", {_MEMBERS.strip()}, {_WEIGHTS.strip()}, {_STUDY.strip()}, {_CALENDAR.strip()},
reb AS (SELECT DISTINCT rebalance_date FROM cal),
pairs AS (SELECT rebalance_date AS date, lag(rebalance_date) OVER (ORDER BY rebalance_date) AS prev FROM reb),
ws AS (SELECT indno, permno, date, weight FROM weights WHERE weight IS NOT NULL),
nw AS (SELECT ws.indno, ws.permno, ws.date, ws.weight AS w_new FROM ws JOIN pairs p ON p.date = ws.date AND p.prev IS NOT NULL),
ow AS (SELECT ws.indno, ws.permno, p.date, ws.weight AS w_old FROM ws JOIN pairs p ON p.prev = ws.date),
b AS (SELECT coalesce(nw.indno, ow.indno) AS indno, coalesce(nw.date, ow.date) AS date, w_new, w_old
      FROM nw FULL OUTER JOIN ow ON nw.indno = ow.indno AND nw.permno = ow.permno AND nw.date = ow.date)
SELECT indno, date, count(*) FILTER (WHERE w_old IS NULL) AS n_added, count(*) FILTER (WHERE w_new IS NULL) AS n_removed,
       0.5 * sum(abs(coalesce(w_new, 0) - coalesce(w_old, 0))) AS turnover
FROM b GROUP BY indno, date
""")

BUILD_SECURITY_PANEL_SQL = SECURITY_PANEL_SQL

SIZE_DECILE_INDICES_SQL = _with_panel(f""", {_LAGGED_CAP.strip()}, deciles AS (
  SELECT permno, year(date) + 1 AS held,
    1 + (10 * (row_number() OVER w - 1)) // count(*) OVER (PARTITION BY year(date)) AS decile
  FROM panel WHERE month(date) = 12 AND exchcd IN (1, 2, 3) AND market_cap > 0
  WINDOW w AS (PARTITION BY year(date) ORDER BY market_cap, permno)
)
SELECT decile, date, count(*) AS n_securities,
  sum(lag_cap * ret) / nullif(sum(lag_cap) FILTER (WHERE ret IS NOT NULL), 0) AS vwretd,
  sum(lag_cap * retx) / nullif(sum(lag_cap) FILTER (WHERE retx IS NOT NULL), 0) AS vwretx, sum(cap) AS totval
FROM lagged l JOIN deciles d ON d.permno = l.permno AND d.held = year(l.date) GROUP BY decile, date
""")

ROLLING_MARKET_BETA_SQL = _with_panel("""
, pairs AS (
  SELECT permno, date, year(date) * 12 + month(date) AS m, ret, vwretd AS x FROM panel LEFT JOIN index_series ON caldt = date
), used AS (SELECT permno, m, ret, x FROM pairs WHERE ret IS NOT NULL AND x IS NOT NULL), fits AS (
  SELECT p.permno, p.date, count(u.ret) AS n_months, regr_slope(u.ret, u.x) AS slope, regr_intercept(u.ret, u.x) AS level,
    regr_syy(u.ret, u.x) AS yy, regr_sxy(u.ret, u.x) AS xy, min(u.x) < max(u.x) AS varies
  FROM pairs p LEFT JOIN used u ON u.permno = p.permno AND u.m BETWEEN p.m - 59 AND p.m GROUP BY p.permno, p.date
)
SELECT permno, date, n_months, CASE WHEN n_months >= 24 AND varies THEN slope END AS beta,
  CASE WHEN n_months >= 24 AND varies THEN level END AS alpha,
  CASE WHEN n_months >= 24 AND varies THEN sqrt(greatest(yy - slope * xy, 0) / (n_months - 2)) END AS resid_std
FROM fits
""")

DEALER_OPEN_POSITIONS_SQL = """
WITH counted AS (
  SELECT DISTINCT trade_id, dealer_id, start_date, tenor_days, upper(trim(trade_direction)) AS way, coalesce(start_leg_amount, 0) AS amount
  FROM repo_trades WHERE upper(trim(trade_direction)) IN ('RECEIVED', 'DELIVERED') AND tenor_days > 0
), days AS (SELECT dealer_id, way, amount, start_date + unnest(range(tenor_days))::INT AS day FROM counted)
SELECT dealer_id, day, count(*) AS n_open, sum(CASE WHEN way = 'RECEIVED' THEN amount ELSE 0 END) AS received,
  sum(CASE WHEN way = 'DELIVERED' THEN amount ELSE 0 END) AS delivered,
  sum(CASE WHEN way = 'RECEIVED' THEN amount ELSE -amount END) AS net
FROM days GROUP BY dealer_id, day
"""

TYPED_SQL_EXTRACT_SQL = "SELECT date, permno, cusip, shrout, prc, ret, retx FROM stock_month"

ISSUER_GROUPS_SQL = """
WITH RECURSIVE rows AS (
  SELECT DISTINCT NULL::VARCHAR AS a, 'permno:' || permno AS b, 'permco:' || permco AS c FROM stock_month
  UNION SELECT 'gvkey:' || gvkey, 'permno:' || lpermno, 'permco:' || lpermco FROM link_table WHERE linktype LIKE 'L%'
), pairs AS (
  SELECT DISTINCT x, y FROM (SELECT unnest([a, a, a, b, b, b, c, c, c]) AS x, unnest([a, b, c, a, b, c, a, b, c]) AS y FROM rows)
  WHERE x IS NOT NULL AND y IS NOT NULL
), reach AS (
  SELECT x AS id, y AS other FROM pairs UNION SELECT r.id, p.y FROM reach r JOIN pairs p ON p.x = r.other
)
SELECT id, min(other) AS issuer_id, count(*) AS n_ids FROM reach GROUP BY id
"""

OPEN_REPO_BOOK_STREAM_SQL = DEALER_OPEN_POSITIONS_SQL


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and not name.startswith("_") and name != "SECURITY_PANEL_SQL"
    }
