"""Query a warehouse with Spark SQL."""

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.ingest import sheets
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import FACT_TAX, STAR_SCHEMA_TABLES

_IDENTIFIER = re.compile(r"`((?:[^`]|``)+)`|(\w+)")


def query_warehouse(
    warehouse: Warehouse,
    statement: str,
    parameters: dict[str, Any] | list[Any] | None = None,
) -> DataFrame:
    """Run Spark SQL against the warehouse's existing tables, binding `parameters` to `:name` or `?` markers.

    The star schema tables and `fact_tax` are available by name. Each loaded sheet is available under its
    exact `table_name`, unless that collides with one of the names listed here. The `sheet_columns` and
    `sheet_rows` views combine all sheets, so a query can span any number of them. Identifiers are
    case-sensitive only if some table or column names differ by case alone.
    """
    spark = _isolated_session(warehouse.spark)
    isolated = Warehouse(spark, warehouse.root)
    views = (
        _sheet_views(isolated, statement) if isolated.has(sheets.SHEET_CELLS) else {}
    )
    views |= {
        spec.name: isolated.read(spec)
        for spec in (*STAR_SCHEMA_TABLES, FACT_TAX)
        if isolated.has(spec)
    }
    if any(
        _has_case_collision(names)
        for names in (list(views), *(df.columns for df in views.values()))
    ):
        spark.conf.set("spark.sql.caseSensitive", "true")
    for name, df in views.items():
        df.createTempView(f"`{name.replace('`', '``')}`")
    return spark.sql(statement, args=parameters)


def _sheet_views(warehouse: Warehouse, statement: str) -> dict[str, DataFrame]:
    """Build the sheet views, skipping sheets the statement doesn't name because there may be millions."""
    identifiers = {
        quoted.replace("``", "`") or unquoted
        for quoted, unquoted in _IDENTIFIER.findall(statement)
    }
    referenced_tables = (
        sheets.list_loaded_tables(warehouse)
        .where(F.col("table_name").isin(identifiers))
        .collect()
    )
    views = {
        name: sheets.read_sheet_table(warehouse, name) for (name,) in referenced_tables
    }
    return views | {
        "sheet_columns": sheets.get_sheet_columns(warehouse),
        "sheet_rows": sheets.get_sheet_rows(warehouse),
    }


def _isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _has_case_collision(names: list[str]) -> bool:
    return len({name.lower() for name in names}) < len(names)
