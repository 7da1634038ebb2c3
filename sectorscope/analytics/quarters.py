"""Time series analysis of tax turnover.

Rows are aggregated per company and quarter before any window function runs. This avoids skew: even a
tax group with a third of all rows has at most one row per calendar quarter in its window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.amounts import ratio, sum_where
from sectorscope.functions.codes import nace_code
from sectorscope.functions.periods import (
    QUARTERS,
    quarter_index,
    quarter_number,
    quarter_of,
    year_of,
)
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import previous_year_value
from sectorscope.scratch import checkpoint, materialize
from sectorscope.star.facts import COMPANY_YEAR

QUARTER_COLUMNS = [f"q{number}" for number in QUARTERS]


def aggregate_quarterly_turnover(tax: DataFrame) -> DataFrame:
    """Sum `turnover` per company and declared quarter, adding the `quarter_index` as `quarter`."""
    key = ["registry_code", "tax_year", "quarter_no"]
    valid_rows = tax.withColumn("quarter_no", quarter_number()).dropna(
        subset=[*key, "turnover"]
    )
    quarters = valid_rows.groupBy(key).agg(F.sum("turnover").alias("turnover"))
    return quarters.withColumn(
        "quarter", quarter_index(F.col("tax_year"), F.col("quarter_no"))
    )


def aggregate_annual_turnover(tax: DataFrame) -> DataFrame:
    """Sum turnover per company and year, with the quarters pivoted into columns `q1` to `q4`.

    Rows with an unparseable quarter count towards the annual total only.
    """
    annual_totals = (
        tax.withColumn("quarter_no", quarter_number())
        .groupBy("registry_code", "tax_year")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("turnover").alias("turnover"),
            *(
                sum_where(F.col("quarter_no") == number, "turnover").alias(f"q{number}")
                for number in QUARTERS
            ),
        )
    )
    return annual_totals.withColumn(
        "quarters_filled",
        sum(F.isnotnull(name).cast("int") for name in QUARTER_COLUMNS),
    )


def is_fully_active() -> Column:
    """Check whether a row from `aggregate_annual_turnover` has positive turnover in all four quarters."""
    return (F.col("quarters_filled") == 4) & (F.least(*QUARTER_COLUMNS) > 0)


def compute_trailing_turnover(tax: DataFrame) -> DataFrame:
    """Compute each quarter's trailing twelve-month turnover and the year-over-year growth in quarterly turnover."""
    company_window = Window.partitionBy("registry_code").orderBy("quarter")
    trailing_window = company_window.rangeBetween(-3, 0)
    prior_year_turnover = F.first("turnover").over(company_window.rangeBetween(-4, -4))
    metrics = {
        "trailing_turnover": F.sum("turnover").over(trailing_window),
        "quarters_present": F.count("*").over(trailing_window).cast("int"),
        "growth_factor": F.when(
            prior_year_turnover > 0, ratio("turnover", prior_year_turnover)
        ),
    }
    return aggregate_quarterly_turnover(tax).withColumns(metrics).drop("quarter")


def find_filing_gaps(tax: DataFrame) -> DataFrame:
    """Find each run of consecutive quarters with missing turnover between two quarters a company has filed."""
    previous_quarter = F.lag("quarter").over(
        Window.partitionBy("registry_code").orderBy("quarter")
    )
    gap_bounds = aggregate_quarterly_turnover(tax).withColumns(
        {"first": previous_quarter + 1, "last": F.col("quarter") - 1}
    )
    gap_start, gap_end = F.col("first"), F.col("last")
    return gap_bounds.where(gap_start <= gap_end).select(
        "registry_code",
        year_of(gap_start).alias("from_year"),
        quarter_of(gap_start).alias("from_quarter"),
        year_of(gap_end).alias("to_year"),
        quarter_of(gap_end).alias("to_quarter"),
        (gap_end - gap_start + 1).cast("int").alias("quarters_missing"),
    )


def compute_seasonality(stakes: DataFrame, tax: DataFrame) -> DataFrame:
    """Estimate each sector's revenue per quarter of the year. A `seasonal_index` of 1 is an average quarter.

    Revenue is only reported annually, so each stake is allocated to quarters in proportion to the
    company's tax turnover.
    """
    annual_total = sum(map(F.col, QUARTER_COLUMNS))
    active_years = aggregate_annual_turnover(tax).where(is_fully_active())
    quarterly_shares = active_years.select(
        "registry_code",
        F.col("tax_year").alias("report_year"),
        *(ratio(name, annual_total).alias(name) for name in QUARTER_COLUMNS),
    )
    sectors = (
        stakes.join(quarterly_shares, COMPANY_YEAR)
        .groupBy("activity_code")
        .agg(
            F.sum("revenue").alias("total"),
            F.array(
                *(F.sum(F.col("revenue") * F.col(name)) for name in QUARTER_COLUMNS)
            ).alias("quarters"),
        )
    )
    return sectors.select(
        "*", F.posexplode("quarters").alias("position", "revenue")
    ).select(
        "activity_code",
        (F.col("position") + 1).alias("quarter_no"),
        "revenue",
        (4 * ratio("revenue", "total")).alias("seasonal_index"),
    )


def compute_sector_turnover_growth(stakes: DataFrame, tax: DataFrame) -> DataFrame:
    """Compute year-over-year growth in quarterly tax turnover per NACE class, the earliest signal of a trend change.

    Only companies with positive turnover in both quarters are included, so missing declarations aren't mistaken
    for a decline. A company's turnover is allocated to classes in proportion to its last reported revenue.
    """
    company_window = Window.partitionBy("registry_code")
    sector_shares = (
        stakes.withColumn(
            "is_latest",
            F.col("report_year") == F.max("report_year").over(company_window),
        )
        .where("is_latest")
        .groupBy("registry_code", nace_code().alias("nace_code"))
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            "registry_code",
            "nace_code",
            ratio("revenue", F.sum("revenue").over(company_window)).alias("share"),
        )
    )
    comparable = (
        aggregate_quarterly_turnover(tax)
        .withColumn("turnover", F.col("turnover").cast("double"))
        .withColumn(
            "earlier",
            previous_year_value(
                "turnover", ["registry_code", "quarter_no"], "tax_year"
            ),
        )
        .where((F.col("turnover") > 0) & (F.col("earlier") > 0))
    )
    current_turnover, prior_year_turnover = (
        F.sum(F.col("share") * F.col(name)) for name in ("turnover", "earlier")
    )
    return (
        comparable.join(sector_shares, "registry_code")
        .groupBy("nace_code", "tax_year", "quarter_no")
        .agg(
            F.count("*").alias("companies"),
            current_turnover.alias("turnover"),
            prior_year_turnover.alias("turnover_year_before"),
            ratio(current_turnover, prior_year_turnover).alias("growth_factor"),
        )
    )


def find_tax_groups(tax: DataFrame) -> DataFrame:
    """Find registry codes shared by several filing units, identified by multiple company names in most quarters."""
    key = ["registry_code", "tax_year", "quarter_no"]
    valid_rows = tax.withColumn("quarter_no", quarter_number()).dropna(
        subset=[*key, "company_name"]
    )
    name_hash = F.xxhash64("company_name")
    quarters = valid_rows.groupBy(key).agg(
        (F.min(name_hash) != F.max(name_hash)).alias("several_names")
    )
    codes = quarters.groupBy("registry_code").agg(
        (2 * F.count_if("several_names") > F.count("*")).alias("is_group")
    )
    return codes.where("is_group").select("registry_code")


def tax_group_units(tax: DataFrame) -> DataFrame:
    """Compute each unit's annual `turnover` and its share of the tax group total.

    The star schema attributes a group's entire turnover to one registry code, which inflates that company's coefficient.
    """
    group_year = ["registry_code", "tax_year"]
    tax_group_rows = join_skewed(
        tax, materialize(find_tax_groups(tax)), ["registry_code"], "left_semi"
    )
    units = checkpoint(
        tax_group_rows.groupBy(*group_year, "company_name").agg(
            F.sum("turnover").alias("turnover")
        )
    )
    totals = units.groupBy(group_year).agg(
        F.count("*").alias("group_units"), F.sum("turnover").alias("total")
    )
    return (
        join_skewed(units, totals, group_year)
        .withColumn("group_share", ratio("turnover", "total"))
        .drop("total")
    )
