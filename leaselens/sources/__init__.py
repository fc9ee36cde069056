"""Readers for the raw extracts: declared schemas, Parquet snapshots and JDBC."""

from leaselens.sources.tables import SCHEMAS, read_table, Tables

__all__ = ["SCHEMAS", "read_table", "Tables"]
