"""Declared schemas, typed readers and idempotent table writers."""

from panelspark.sources.schemas import SCHEMAS, schema_of
from panelspark.sources.tables import TableSet, read_table
from panelspark.sources.sinks import write_table

__all__ = ["SCHEMAS", "schema_of", "TableSet", "read_table", "write_table"]
