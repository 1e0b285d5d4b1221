"""Declared schemas of the source tables.

Reading with a declared schema skips inference, fails fast on drifted files and
gives every job the same types whatever file produced the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

#: Column types used by the source tables.
_TYPES: dict[str, DataType] = {
    "DATE": DateType(), "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
    "STRING": StringType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}

_DDL = {
    "stock_month": (
        "date DATE, permno BIGINT, permco BIGINT, ret DOUBLE, retx DOUBLE, prc DOUBLE, altprc DOUBLE, "
        "vol DOUBLE, shrout DOUBLE, cfacshr DOUBLE, cfacpr DOUBLE, cusip STRING"
    ),
    "name_history": (
        "permno BIGINT, namedt DATE, nameendt DATE, comnam STRING, shrcd INT, exchcd INT, "
        "shrcls STRING, naics STRING, siccd INT"
    ),
    "delistings": "permno BIGINT, dlstdt DATE, dlstcd INT, dlret DOUBLE, dlretx DOUBLE",
    "membership": (
        "permno BIGINT, indno BIGINT, mbrstartdt DATE, mbrenddt DATE, mbrflg STRING, indfam BIGINT"
    ),
    "index_series": (
        "caldt DATE, vwretd DOUBLE, vwindd DOUBLE, vwretx DOUBLE, vwindx DOUBLE, ewretd DOUBLE, "
        "ewindd DOUBLE, ewretx DOUBLE, ewindx DOUBLE, sprtrn DOUBLE, spindx DOUBLE, totval DOUBLE, "
        "totcnt BIGINT"
    ),
    "fundamentals": (
        "gvkey STRING, datadate DATE, tic STRING, conm STRING, at DOUBLE, lt DOUBLE, "
        "datafmt STRING, consol STRING, indfmt STRING"
    ),
    "security_month": "gvkey STRING, datadate DATE, prccm DOUBLE, cshoq DOUBLE",
    "link_table": (
        "gvkey STRING, lpermno BIGINT, lpermco BIGINT, linktype STRING, linkprim STRING, "
        "linkdt DATE, linkenddt DATE"
    ),
    "repo_trades": (
        "trade_id BIGINT, trade_ts TIMESTAMP_NTZ, report_ts TIMESTAMP_NTZ, start_date DATE, "
        "dealer_id BIGINT, trade_direction STRING, collateral_type STRING, tenor_days INT, "
        "rate DOUBLE, start_leg_amount DOUBLE"
    ),
    "float_factors": "permno BIGINT, date DATE, factor DOUBLE",
    "index_divisors": "indno BIGINT, date DATE, divisor DOUBLE",
}


def _struct(ddl: str) -> StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}

#: Tables whose row counts the inventory job reports, in a fixed order: those that a study starts from.
SOURCE_TABLES = tuple(name for name in _DDL if name not in ("float_factors", "index_divisors"))


def schema_of(name: str) -> StructType:
    """Declared schema of the source table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise KeyError(f"no declared schema for table {name!r}") from exc
