"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from sectorscope.filesystem import FileSystem
from sectorscope.schemas import (
    ANNUAL_REPORT,
    DOWNLOAD,
    LOADED_AT,
    REVENUE_LINE,
    TAX_ROW,
    to_ddl,
)

INPUT_TABLES = {
    "tax_quarters": TAX_ROW | LOADED_AT,
    "revenue_lines": REVENUE_LINE | LOADED_AT,
    "annual_reports": ANNUAL_REPORT | LOADED_AT,
    "tax_files": DOWNLOAD,
    "register_archives": DOWNLOAD,
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "workbooks": {
        "file_id": "bigint",
        "table_name": "string",
        "sheet_name": "string",
        "fetched_at": "timestamp_ntz",
        "content": "binary",
    },
}


class Delivery(NamedTuple):
    """The three source DataFrames used to build the star schema."""

    tax: DataFrame
    lines: DataFrame
    reports: DataFrame

    def where(self, condition: Column) -> "Delivery":
        return Delivery(*(df.where(condition) for df in self))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read all tax rows, revenue lines and annual reports from the data directory."""
    tables = ("tax_quarters", "revenue_lines", "annual_reports")
    return Delivery(*(read_input(spark, data_dir, table) for table in tables))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Read an input table as a streaming DataFrame that picks up files as they arrive."""
    path = f"{data_dir}/{table}.parquet"
    if not FileSystem(spark, path).is_folder(path):
        # The file source treats a plain path as a directory; a glob pattern lets it read a single file.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, the source ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
