"""Shared defaults and input loaders for the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.filesystem import FileSystem
from sectorscope.ingest.feeds import REGISTER_FEED, TAX_FEED, Feed
from sectorscope.ingest.records import ReadPlan, read_downloads
from sectorscope.schemas import REVENUE_FACT
from sectorscope.sources.inputs import read_delivery, read_input
from sectorscope.star.facts import (
    filter_lines_by_reports,
    market_stakes,
    revenue_facts,
    with_tax_turnover,
)
from sectorscope.star.views import Star, derive_star, read_star
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.layout import FACT_TAX, FACT_TURNOVER

FIRST_REPORT_YEAR = 2019
LAST_REPORT_YEAR = 2023
BASE_YEARS = (2022, 2023)

# Activity codes for software development and for data processing and hosting.
SOFTWARE, HOSTING = "62011", "63111"

# In jobs that replay two loads, rows loaded before this date form the first batch.
CUTOFF = "2024-01-01"
DOWNLOAD_CUTOFF = "2024-10-01"

DOWNLOAD_TABLES = {TAX_FEED: "tax_files", REGISTER_FEED: "register_archives"}


class WarehouseInUse(RuntimeError):
    """Raised when a replay job targets tables that already contain data."""


def replay_warehouse(
    spark: SparkSession, warehouse_dir: str | None, *target_specs: TableSpec
) -> Warehouse:
    """Open a warehouse for a replay. Target tables must be empty so old rows are not applied over newer ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    if in_use := [
        spec.name
        for spec in target_specs
        if warehouse.has(spec) and warehouse.table(spec).has_files()
    ]:
        raise WarehouseInUse(
            f"this job replays two loads, but {warehouse.root} already has {', '.join(in_use)}; "
            "add a single delivery with the `load` or `deliver` command, or with sectorscope.star.maintenance"
        )
    return warehouse


def load_downloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, data_dir, DOWNLOAD_TABLES[feed])


def load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> ReadPlan:
    return read_downloads(load_downloads(spark, data_dir, feed), feed)


def load_tax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tax rows from the warehouse, falling back to the input table."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(FACT_TAX)
        if warehouse.has(FACT_TAX)
        else read_input(spark, data_dir, "tax_quarters")
    )


def load_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_staged_input(spark, data_dir, "revenue_lines")


def load_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_staged_input(spark, data_dir, "annual_reports")


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the stored star schema if `data_dir` is a warehouse; otherwise derive it from the input tables."""
    warehouse = Warehouse(spark, data_dir)
    return (
        read_star(warehouse)
        if warehouse.has(FACT_TURNOVER)
        else derive_star(read_delivery(spark, data_dir))
    )


def load_current_star(spark: SparkSession, data_dir: str) -> Star:
    """Like `load_star`, but deduplicate stored facts and join them to the current tax totals."""
    star = load_star(spark, data_dir)
    if not Warehouse(spark, data_dir).has(FACT_TAX):
        return star
    return star._replace(
        fact_turnover=with_tax_turnover(
            load_facts(spark, data_dir), load_tax_rows(spark, data_dir)
        )
    )


def load_facts(
    spark: SparkSession, data_dir: str, *years: int, as_stored: bool = False
) -> DataFrame:
    """Return the distinct `load_star` facts for `years` (default: all), without tax turnover. No tax data is read.

    With `as_stored`, skip deduplication: a fact appears once per tax total written by append-mode refreshes.
    """
    year_filter = F.col("report_year").isin(*years) if years else F.lit(True)
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(FACT_TURNOVER):
        stored_facts = (
            warehouse.read(FACT_TURNOVER).where(year_filter).select(*REVENUE_FACT)
        )
        return stored_facts if as_stored else stored_facts.distinct()
    lines = load_revenue_lines(spark, data_dir)
    reports = load_annual_reports(spark, data_dir).where(year_filter)
    return revenue_facts(
        filter_lines_by_reports(reports, lines) if years else lines, reports
    )


def load_stakes(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    """Return revenue per company, activity and year for `years` (default: all)."""
    return market_stakes(load_facts(spark, data_dir, *years))


def _read_staged_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    is_missing = not FileSystem(spark, data_dir).exists(f"{data_dir}/{table}.parquet")
    if is_missing and Warehouse(spark, data_dir).has(FACT_TURNOVER):
        raise LookupError(
            f"this job needs the input table {table}, which the warehouse {data_dir} doesn't keep"
        )
    return read_input(spark, data_dir, table)
