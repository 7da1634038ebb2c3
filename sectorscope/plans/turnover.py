"""Jobs that analyze tax turnover and use it to estimate revenue that hasn't been reported yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.analytics import coefficients, quarters, sketches
from sectorscope.functions.periods import is_before
from sectorscope.ingest.records import read_downloads
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.plans.common import (
    BASE_YEARS,
    DOWNLOAD_CUTOFF,
    DOWNLOAD_TABLES,
    load_downloads,
    load_facts,
    replay_warehouse,
    load_stakes,
    load_star,
    load_tax_rows,
)
from sectorscope.star.quarterly import run_quarter
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import STAR_SCHEMA_TABLES


def annual_tax_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tax turnover by company and year, with the four quarters pivoted into columns."""
    return cast_decimals_to_double(
        quarters.aggregate_annual_turnover(load_tax_rows(spark, data_dir))
    )


def trailing_four_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month turnover and year-on-year growth by company and quarter."""
    return cast_decimals_to_double(
        quarters.compute_trailing_turnover(load_tax_rows(spark, data_dir))
    )


def tax_filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing quarters that leave a company's annual turnover incomplete."""
    return quarters.find_filing_gaps(load_tax_rows(spark, data_dir))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of quarterly turnover by county and year."""
    return sketches.estimate_turnover_quantiles(load_tax_rows(spark, data_dir))


def sector_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each sector's revenue across the quarters of the year."""
    return quarters.compute_seasonality(
        load_stakes(spark, data_dir), load_tax_rows(spark, data_dir)
    )


def sector_turnover_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like growth by sector and quarter, using only tax data and sector membership."""
    return quarters.compute_sector_turnover_growth(
        load_stakes(spark, data_dir), load_tax_rows(spark, data_dir)
    )


def tax_group_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units that file under a shared registry code, with each unit's share of that code's turnover."""
    return cast_decimals_to_double(
        quarters.tax_group_units(load_tax_rows(spark, data_dir))
    )


def conversion_coefficient(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = BASE_YEARS,
    registry_code: str | None = None,
) -> DataFrame:
    """Compute the ratio of tax turnover to revenue, both summed over fact rows, for each company or just one."""
    star = load_star(spark, data_dir)
    return coefficients.compute_per_fact_coefficients(
        star.fact_turnover, star.dim_company, years, registry_code
    )


def coefficient_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year_count: int = 2,
) -> DataFrame:
    """Write and return each company's coefficient over the latest report years, counting each year once."""
    table = Warehouse(spark, warehouse_dir).table(coefficients.COEFFICIENTS)
    facts = load_facts(spark, data_dir)
    tax = load_tax_rows(spark, data_dir)
    companies = load_star(spark, data_dir).dim_company
    table.replace(
        coefficients.compute_latest_coefficients(facts, tax, companies, year_count)
    )
    return cast_decimals_to_double(table.read())


def warehouse_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = DOWNLOAD_CUTOFF,
) -> DataFrame:
    """Load downloads before `cutoff`, then all downloads, and build the coefficient table from the warehouse alone."""
    root = replay_warehouse(spark, warehouse_dir, *STAR_SCHEMA_TABLES).root
    for fetch_filter in (is_before(cutoff, "fetched_at"), F.lit(True)):
        downloads = {
            feed: load_downloads(spark, data_dir, feed).where(fetch_filter)
            for feed in DOWNLOAD_TABLES
        }
        parsed_feeds = [
            read_downloads(files, feed) for feed, files in downloads.items()
        ]
        run_quarter(Warehouse(spark, root), parsed_feeds, all_tax=True)
    return coefficient_table(spark, root, warehouse_dir=root)


def coefficient_backtest(
    spark: SparkSession, data_dir: str, *, year_count: int = 2, tolerance: float = 0.1
) -> DataFrame:
    """Backtest coefficient-based estimates against the revenue that was later reported."""
    return coefficients.backtest(
        load_facts(spark, data_dir),
        load_tax_rows(spark, data_dir),
        year_count,
        tolerance,
    )


def fiscal_year_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's coefficient over its fiscal year rather than the calendar year."""
    facts = load_facts(spark, data_dir)
    tax = load_tax_rows(spark, data_dir)
    return cast_decimals_to_double(
        coefficients.compute_fiscal_year_coefficients(facts, tax)
    )


def activity_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = BASE_YEARS,
    iterations: int = 10,
) -> DataFrame:
    """Estimate a conversion coefficient for each activity from company totals."""
    stakes = load_stakes(spark, data_dir, *years)
    tax = load_tax_rows(spark, data_dir)
    return coefficients.estimate_activity_coefficients(stakes, tax, iterations)


def coefficient_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = BASE_YEARS,
    times_median: float = 2.0,
    min_companies: int = 3,
) -> DataFrame:
    """Find companies whose ratio of tax turnover to revenue far exceeds their sector's median."""
    stakes = load_stakes(spark, data_dir, *years).where(
        F.col("report_year") == max(years)
    )
    return coefficients.find_coefficient_outliers(
        stakes, _base_coefficients(spark, data_dir, years), times_median, min_companies
    )


def company_revenue_nowcast(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = BASE_YEARS
) -> DataFrame:
    """Estimate each company's revenue for the quarters after the base years."""
    base = _base_coefficients(spark, data_dir, years)
    return cast_decimals_to_double(
        coefficients.nowcast_company_revenue(
            base, load_tax_rows(spark, data_dir), max(years)
        )
    )


def sector_nowcast(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = BASE_YEARS
) -> DataFrame:
    """Estimate each sector's revenue for the year after the base years."""
    stakes = load_stakes(spark, data_dir, *years)
    base = _base_coefficients(spark, data_dir, years)
    return cast_decimals_to_double(
        coefficients.nowcast_sector_revenue(
            stakes, base, load_tax_rows(spark, data_dir), max(years)
        )
    )


def _base_coefficients(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    return coefficients.compute_base_coefficients(
        load_facts(spark, data_dir, *years), load_tax_rows(spark, data_dir), years
    )
