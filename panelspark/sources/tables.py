"""Typed readers for the source tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of files). Readers apply the declared schema and nothing else, so filters
and projections written later still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.schemas import schema_of


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_location(data_dir, name))


@dataclass(frozen=True)
class TableSet:
    """The source tables of one data folder, read lazily on attribute access."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def stock_month(self) -> DataFrame:
        return self.table("stock_month")

    @property
    def name_history(self) -> DataFrame:
        return self.table("name_history")

    @property
    def delistings(self) -> DataFrame:
        return self.table("delistings")

    @property
    def membership(self) -> DataFrame:
        return self.table("membership")

    @property
    def index_series(self) -> DataFrame:
        return self.table("index_series")

    @property
    def fundamentals(self) -> DataFrame:
        return self.table("fundamentals")

    @property
    def security_month(self) -> DataFrame:
        return self.table("security_month")

    @property
    def link_table(self) -> DataFrame:
        return self.table("link_table")

    @property
    def repo_trades(self) -> DataFrame:
        return self.table("repo_trades")
