"""Declared schemas, table readers and writers."""

from roadlens.sources.schemas import SCHEMAS, SOURCE_TABLES
from roadlens.sources.tables import read_table, read_tables, table_path

__all__ = ["SCHEMAS", "SOURCE_TABLES", "read_table", "read_tables", "table_path"]
