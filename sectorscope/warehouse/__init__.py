"""Typed Parquet tables in a folder on any Hadoop-compatible file system."""

from sectorscope.warehouse.table import Table, TableSpec, Warehouse

__all__ = ["Table", "TableSpec", "Warehouse"]
