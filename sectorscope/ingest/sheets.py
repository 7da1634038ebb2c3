"""Load Excel sheets as named tables.

All sheets are stored in one shared cell table, so a single job can load any number of workbooks
with different schemas. `read_sheet_table` pivots one sheet back into rows and columns, and
`get_sheet_rows` returns the rows of all sheets at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.amounts import to_decimal_string
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import min_row_per_key
from sectorscope.scratch import materialize
from sectorscope.sources.downloads import discover_files
from sectorscope.sources.xlsx import CELL_COLUMNS, VALUE_COLUMNS, read_cells
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.changes import insert_if_absent

DEFAULT_SHEET = "Sheet1"

_TARGET_COLUMNS = {"table_name": "string", "file_id": "bigint"}

# Each table has one marker row with no cell data, so an empty sheet still counts as created.
SHEET_CELLS = TableSpec(
    "sheet_cells",
    _TARGET_COLUMNS | CELL_COLUMNS,
    sort=("table_name", "row_no", "column_no"),
)
FAILED_REQUESTS = TableSpec(
    "failed_sheet_requests",
    _TARGET_COLUMNS | {"sheet_name": "string", "status": "string"},
    key=("file_id",),
)


def load_sheets(warehouse: Warehouse, requests: DataFrame) -> None:
    """Create each requested table that doesn't exist yet from its earliest successful request.

    Tables are immutable, so requests for existing ones are skipped without opening the workbook.
    Requests with an unreadable workbook or a missing sheet are written to `FAILED_REQUESTS`.
    """
    cells_table = warehouse.table(SHEET_CELLS)
    with_defaults = requests.fillna({"sheet_name": DEFAULT_SHEET})
    pending = with_defaults.join(
        _get_created_tables(cells_table.read()), "table_name", "left_anti"
    )
    cells = read_cells(pending, F.col("sheet_name"))
    statuses = cells.where(F.isnotnull("status")).select("file_id", "status")
    results = materialize(with_defaults.drop("content").join(statuses, "file_id"))
    first_successful = (
        results.where(F.col("status") == "read")
        .groupBy("table_name")
        .agg(F.min_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id"))
    )
    insert_if_absent(
        warehouse.table(FAILED_REQUESTS), results.where(F.col("status") != "read")
    )
    cells_table.append(cells.join(first_successful, "file_id"))


def load_workbook(
    warehouse: Warehouse, path: str, table_name: str, sheet_name: str = DEFAULT_SHEET
) -> None:
    """Run `load_sheets` for the single workbook at `path`."""
    request_columns = {"table_name": F.lit(table_name), "sheet_name": F.lit(sheet_name)}
    load_sheets(
        warehouse, discover_files(warehouse.spark, path).withColumns(request_columns)
    )


def read_stored_cells(warehouse: Warehouse) -> DataFrame:
    """Return the non-empty cells of all loaded tables, excluding header rows."""
    cells = warehouse.read(SHEET_CELLS).where(F.col("row_no") > 1)
    return cells.select(
        "table_name", "row_no", "column_no", "file_id", "column_name", *VALUE_COLUMNS
    )


def list_loaded_tables(warehouse: Warehouse) -> DataFrame:
    """Return the `table_name` of every loaded sheet."""
    return _get_created_tables(warehouse.read(SHEET_CELLS))


def get_sheet_columns(warehouse: Warehouse) -> DataFrame:
    """Return each loaded table's columns and their `data_type`, keeping the first of any duplicate names."""
    column_types = _infer_types(
        warehouse.read(SHEET_CELLS).where(F.isnotnull("row_no")), ["table_name"]
    )
    return min_row_per_key(column_types, ["table_name", "column_name"], ["column_no"])


def get_sheet_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows of all loaded tables. `cells` maps each column name to its `text` and, if numeric, `number`."""
    headers = warehouse.read(SHEET_CELLS).where(F.col("row_no") == 1)
    unique_columns = headers.groupBy("table_name", "column_name").agg(
        F.min("column_no").alias("column_no")
    )
    cells = join_skewed(
        read_stored_cells(warehouse),
        unique_columns.drop("column_name"),
        ["table_name", "column_no"],
        "left_semi",
    )
    entry = F.struct(
        "column_name",
        F.struct(_cell_text().alias("text"), F.col("number_value").alias("number")),
    )
    cells_by_row = cells.dropDuplicates(
        ["table_name", "row_no", "column_name"]
    ).groupBy("table_name", "row_no")
    return cells_by_row.agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def read_sheet_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Pivot a loaded sheet into the columns from `get_sheet_columns`, omitting rows with no value in any of them."""
    is_target_table = F.col("table_name") == table_name
    if list_loaded_tables(warehouse).where(is_target_table).isEmpty():
        raise LookupError(f"no sheet has been loaded as {table_name!r}")
    value_by_type = {
        data_type: F.col(name) for name, data_type in VALUE_COLUMNS.items()
    } | {"string": _cell_text()}
    # Safe to collect: the result is bounded by `xlsx.MAX_COLUMNS`.
    columns = (
        get_sheet_columns(warehouse)
        .where(is_target_table)
        .orderBy("column_no")
        .collect()
    )
    pivot_exprs = [
        F.max(
            F.when(
                F.col("column_no") == column.column_no, value_by_type[column.data_type]
            )
        ).alias(f"c{column.column_no}")
        for column in columns
    ]
    cells = read_stored_cells(warehouse).where(
        is_target_table
        & F.col("column_no").isin([column.column_no for column in columns])
    )
    pivoted = (
        cells.groupBy("row_no")
        .agg(F.count("*").alias("cells"), *pivot_exprs)
        .orderBy("row_no")
    )
    return pivoted.drop("row_no", "cells").toDF(
        *(column.column_name for column in columns)
    )


def infer_column_types(workbooks: DataFrame) -> DataFrame:
    """Infer the type of each named column from all its cells, for every sheet in the readable workbooks."""
    columns = materialize(
        _infer_types(read_cells(workbooks, F.lit(None)), ["file_id", "sheet", "status"])
    )
    unreadable = columns.where(F.col("status") == "unreadable")
    return (
        columns.where(F.isnull("status"))
        .drop("status")
        .join(unreadable, "file_id", "left_anti")
    )


def _cell_text() -> Column:
    return F.coalesce(
        to_decimal_string(F.col("number_value")),
        *(F.col(name).cast("string") for name in VALUE_COLUMNS),
    )


def _get_created_tables(cells: DataFrame) -> DataFrame:
    return cells.where(F.isnull("row_no")).select("table_name")


def _infer_types(cells: DataFrame, group_keys: list[str]) -> DataFrame:
    """Infer each column's type from its data cells, falling back to 'string' for mixed or empty columns."""
    cell_count = F.count_if(F.col("row_no") > 1)
    data_type = F.when(cell_count == 0, "string")
    for name in ("number_value", "date_value", "bool_value"):
        data_type = data_type.when(F.count(name) == cell_count, VALUE_COLUMNS[name])
    return cells.groupBy(*group_keys, "column_no", "column_name").agg(
        cell_count.alias("filled_cells"),
        data_type.otherwise("string").alias("data_type"),
    )
