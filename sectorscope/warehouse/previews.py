"""Preview tables after a load: schemas, row counts and sample rows."""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import union_by_name
from sectorscope.schemas import SOURCE_FILE
from sectorscope.scratch import materialize
from sectorscope.warehouse.layout import RUN_COLUMN

PREVIEW_COLUMNS = {
    "table_name": "string",
    "preview_no": "int",
    "column_name": "string",
    "column_no": "int",
    "data_type": "string",
    "stored_rows": "bigint",
    "cell_text": "string",
}


def preview_tables(tables: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows per table, unpivoted to one row per cell, without metadata columns.

    An empty table yields one row per column, with `preview_no` 0. The result is materialized, so it outlives the tables.
    """
    return materialize(
        union_by_name(
            _preview_table(name, df.drop(*SOURCE_FILE, *RUN_COLUMN), num_rows)
            for name, df in tables.items()
        )
    )


def show_previews(previews: DataFrame) -> None:
    """Print the output of `preview_tables`, one line per column."""
    cells = previews.orderBy("table_name", "column_no", "preview_no").collect()
    for (name, row_count), table_cells in itertools.groupby(
        cells, lambda cell: (cell.table_name, cell.stored_rows)
    ):
        print(f"{name}: {row_count} rows")
        for heading, column_cells in itertools.groupby(
            table_cells, lambda cell: f"{cell.column_name} {cell.data_type}"
        ):
            print(
                f"  {heading:28}",
                *(repr(cell.cell_text) for cell in column_cells if cell.preview_no),
            )


def _preview_table(name: str, df: DataFrame, num_rows: int) -> DataFrame:
    string_values = F.array(*(F.col(column).cast("string") for column in df.columns))
    sample = df.limit(num_rows).agg(F.collect_list(string_values).alias("sample"))
    combined = union_by_name(
        [sample, df.agg(F.count("*").alias("stored_rows"))], allow_missing=True
    )
    summary = combined.agg(
        *(
            F.first(column, ignorenulls=True).alias(column)
            for column in combined.columns
        )
    )
    indexed_rows = summary.select(
        "stored_rows", F.posexplode_outer("sample").alias("row", "texts")
    )
    cells = indexed_rows.select(
        "*", F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    output_columns = {
        "table_name": F.lit(name),
        "preview_no": F.zeroifnull(F.col("row") + 1),
        "column_no": F.col("place") + 1,
        "data_type": F.get(F.lit([data_type for _, data_type in df.dtypes]), "place"),
        "cell_text": F.get("texts", "place"),
    }
    return cells.withColumns(output_columns).select(*PREVIEW_COLUMNS)
