"""Structured Streaming jobs over the input tables.

Each job processes all available files and returns its output table. When rerun with the same
`warehouse_dir`, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.ingest.feeds import TAX_FEED
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.plans.common import load_annual_reports
from sectorscope.sources.inputs import stream_input
from sectorscope.streaming import files, register, tax
from sectorscope.streaming.logs import read_current_rows
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import FACT_REVENUE, STG_TAX


def stream_tax_file_loads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load tax files into staging as they arrive, and aggregate the staged records per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    files.ingest_download_stream(
        warehouse, stream_input(spark, data_dir, "tax_files"), TAX_FEED
    )
    staged_rows = files.read_ingested_rows(warehouse, TAX_FEED, STG_TAX)
    rows_by_file = staged_rows.groupBy(
        "file_name", "file_id", "tax_year", "tax_quarter"
    )
    return cast_decimals_to_double(
        rows_by_file.agg(
            F.count("*").alias("record_count"), F.sum("turnover").alias("turnover")
        )
    )


def stream_annual_tax_turnover(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each company's annual tax turnover."""
    warehouse = Warehouse(spark, warehouse_dir)
    tax.track_annual_totals(warehouse, stream_input(spark, data_dir, "tax_quarters"))
    return cast_decimals_to_double(read_current_rows(warehouse, tax.ANNUAL_TOTALS))


def stream_current_companies(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each company's latest name and county."""
    warehouse = Warehouse(spark, warehouse_dir)
    tax.track_companies(warehouse, stream_input(spark, data_dir, "tax_quarters"))
    return read_current_rows(warehouse, tax.CURRENT_COMPANIES)


def stream_completed_tax_years(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Track company-years that have all four quarters and can therefore be compared with an annual report."""
    warehouse = Warehouse(spark, warehouse_dir)
    tax.track_completed_years(warehouse, stream_input(spark, data_dir, "tax_quarters"))
    return read_current_rows(warehouse, tax.COMPLETED_YEARS)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count tax rows, missing values and late-arriving quarters per ten-minute window of load time."""
    warehouse = Warehouse(spark, warehouse_dir)
    tax.monitor_loads(warehouse, stream_input(spark, data_dir, "tax_quarters"))
    return read_current_rows(warehouse, tax.LOAD_WINDOWS)


def stream_fact_join(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the revenue line and report streams, writing each fact once regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines, reports = (
        stream_input(spark, data_dir, table)
        for table in ("revenue_lines", "annual_reports")
    )
    register.join_revenue_facts(warehouse, lines, reports)
    return cast_decimals_to_double(warehouse.read(FACT_REVENUE))


def stream_sector_leaders(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Maintain the top `k` companies per sector and year as revenue lines and corrections arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = stream_input(spark, data_dir, "revenue_lines")
    register.track_sector_leaders(
        warehouse, lines, load_annual_reports(spark, data_dir), k
    )
    return cast_decimals_to_double(
        warehouse.read(register.SECTOR_LEADERS).drop("bucket")
    )
