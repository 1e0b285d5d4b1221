"""SQL and JDBC sources.

``run_sql`` runs a Spark SQL statement with bound parameters (never interpolated
into the text) and types the named columns as dates. ``read_jdbc`` reads a query
from a relational database in parallel partitions when a numeric split column
is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.schemas import SCHEMAS
from panelspark.sources.tables import read_table


def run_sql(spark: SparkSession, data_dir: str, query: str, args: Mapping[str, Any] | None = None,
            date_cols: Sequence[str] = ()) -> DataFrame:
    """Run ``query`` with named parameters ``:name`` bound from ``args``.

    The query sees the source tables of ``data_dir`` by name. They are views of a session of
    their own, so the caller's views of the same names stay as they are. Columns in
    ``date_cols`` are cast to DATE, in the caller's time zone.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in SCHEMAS:
        read_table(own, data_dir, name).createOrReplaceTempView(name)
    df = own.sql(query, args=dict(args or {}))
    return df.withColumns({c: F.to_date(F.col(c)) for c in date_cols}) if date_cols else df


def read_jdbc(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """Read the result of ``query`` over JDBC.

    With ``split_column`` and bounds the read is split into ``num_partitions``
    range queries that run in parallel; otherwise it is a single query.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column:
        reader = (reader.option("dbtable", f"({query}) AS q").option("partitionColumn", split_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", num_partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()
