"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "stock_month", "name_history", "delistings", "membership", "index_series", "fundamentals",
    "security_month", "link_table", "repo_trades",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> None:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    rel_cols = {c.lower(): c for c in rel.columns}
    missing = [c for c in cols if c.lower() not in rel_cols]
    assert not missing, f"{label}: reference lacks columns {missing}"
    proj = ", ".join(f'"{rel_cols[c.lower()]}"' for c in cols)
    want = [tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {proj} FROM ({sql})").fetchall()]
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from the reference"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b), f"{label}: row {i} column {c}: Spark {a!r} vs reference {b!r}\n{g}\n{w}"
