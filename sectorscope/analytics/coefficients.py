"""Conversion coefficients between tax turnover and reported revenue.

Tax turnover is published ten days after each quarter, and annual reports six months after year end.
The two measure different things, so a per-company coefficient (turnover / revenue) is used to
estimate revenue from turnover before the annual report is available.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.analytics.markets import largest_activity
from sectorscope.analytics.quarters import (
    QUARTER_COLUMNS,
    aggregate_annual_turnover,
    aggregate_quarterly_turnover,
)
from sectorscope.functions.amounts import ratio
from sectorscope.functions.codes import nace_code
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.operators.joins import broadcast_if_small, join_skewed
from sectorscope.operators.loops import iterate
from sectorscope.operators.slices import exact_percentiles
from sectorscope.scratch import checkpoint
from sectorscope.star.facts import (
    COMPANY_YEAR,
    with_tax_turnover,
    yearly_revenue,
    yearly_tax,
)
from sectorscope.warehouse import TableSpec

COEFFICIENTS = TableSpec(
    "conversion_coefficients",
    {
        "registry_code": "string",
        "years_used": "int",
        "revenue": "decimal(38,2)",
        "tax_turnover": "decimal(38,2)",
        "coefficient": "double",
    },
    key=("registry_code",),
    sort=("registry_code",),
)


def compute_per_fact_coefficients(
    facts: DataFrame,
    companies: DataFrame,
    years: Sequence[int],
    registry_code: str | None = None,
) -> DataFrame:
    """Compute `sum(tax_turnover) / sum(revenue)` over each company's fact rows, optionally for one company.

    Every fact row holds the full year's turnover, so the ratio grows with the number of activities.
    This is the established metric; `compute_latest_coefficients` counts each year once.
    """
    filtered = facts.where(F.col("report_year").isin(list(years)))
    if registry_code is not None:
        filtered = filtered.where(F.col("registry_code") == registry_code)
    ratios = filtered.groupBy("registry_code").agg(
        ratio(F.sum("tax_turnover"), F.sum("revenue")).alias("coefficient")
    )
    with_names = ratios.join(companies, "registry_code").select(
        "company_name", "registry_code", "coefficient"
    )
    return with_names.orderBy(F.asc_nulls_last("company_name"), "registry_code")


def compute_latest_coefficients(
    facts: DataFrame, tax: DataFrame, companies: DataFrame, year_count: int
) -> DataFrame:
    """Compute coefficients for `companies` over the latest `year_count` report years in `facts`."""
    revenue = checkpoint(yearly_revenue(facts.dropna(subset=["report_year"])))
    latest_years = (
        revenue.select("report_year")
        .distinct()
        .orderBy(F.desc("report_year"))
        .limit(year_count)
    )
    years = [row.report_year for row in latest_years.collect()]
    totals = _aggregate_company_totals(
        with_tax_turnover(revenue.where(F.col("report_year").isin(years)), tax)
    )
    return totals.join(companies.select("registry_code"), "registry_code")


def get_comparable_years(facts: DataFrame, tax: DataFrame) -> DataFrame:
    """Return the company-years in which both `revenue` and `tax_turnover` are positive."""
    joined = yearly_revenue(facts).join(yearly_tax(tax), COMPANY_YEAR)
    return joined.where((F.col("revenue") > 0) & (F.col("tax_turnover") > 0))


def compute_base_coefficients(
    facts: DataFrame, tax: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute each company's coefficient over its comparable years in `years`. The result is always positive."""
    base_years = get_comparable_years(facts, tax).where(
        F.col("report_year").isin(list(years))
    )
    return _aggregate_company_totals(base_years).select("registry_code", "coefficient")


def nowcast_company_revenue(
    coefficients: DataFrame, tax: DataFrame, last_reported_year: int
) -> DataFrame:
    """Estimate revenue for each declared quarter not yet covered by an annual report."""
    recent_quarters = aggregate_quarterly_turnover(
        tax.where(F.col("tax_year") > last_reported_year)
    )
    return recent_quarters.join(coefficients, "registry_code").select(
        "registry_code",
        "tax_year",
        "quarter_no",
        F.col("turnover").alias("tax_turnover"),
        "coefficient",
        ratio("turnover", "coefficient").alias("estimated_revenue"),
    )


def nowcast_sector_revenue(
    stakes: DataFrame, coefficients: DataFrame, tax: DataFrame, last_reported_year: int
) -> DataFrame:
    """Estimate each sector's revenue for the year after `last_reported_year`.

    A company's estimate is allocated to activities in proportion to its last reported revenue.
    Revenue is carried forward unchanged for companies with no coefficient or no new turnover.
    """
    year = last_reported_year + 1
    estimates = (
        yearly_tax(tax.where(F.col("tax_year") == year))
        .join(coefficients, "registry_code")
        .select("registry_code", ratio("tax_turnover", "coefficient").alias("estimate"))
    )
    activity_shares = stakes.where(
        F.col("report_year") == last_reported_year
    ).withColumn(
        "share",
        ratio("revenue", F.sum("revenue").over(Window.partitionBy("registry_code"))),
    )
    return (
        activity_shares.join(estimates, "registry_code", "left")
        .groupBy("activity_code")
        .agg(
            F.sum("revenue").alias(f"revenue_{last_reported_year}"),
            F.count("estimate").alias("covered_companies"),
            F.sum(F.coalesce(F.col("estimate") * F.col("share"), "revenue")).alias(
                f"estimated_{year}"
            ),
        )
    )


def find_coefficient_outliers(
    stakes: DataFrame,
    coefficients: DataFrame,
    median_multiplier: float,
    min_companies: int,
) -> DataFrame:
    """Find companies whose coefficient exceeds `median_multiplier` times their sector median.

    A company's sector is the NACE class of its largest stake. Tax turnover includes goods bought
    from other EU countries, so these outliers are likely importers.
    """
    sectors = stakes.groupBy("registry_code").agg(
        nace_code(largest_activity()).alias("nace_code")
    )
    classified = checkpoint(sectors.join(coefficients, "registry_code"))
    medians = exact_percentiles(
        classified, ["nace_code"], "coefficient", {"sector_median": 0.5}
    )
    baselines = medians.where(F.col("group_rows") >= min_companies).select(
        "nace_code", "sector_median"
    )
    compared = join_skewed(classified, baselines, ["nace_code"]).withColumn(
        "times_median", ratio("coefficient", "sector_median")
    )
    return compared.where(
        F.col("coefficient") > median_multiplier * F.col("sector_median")
    )


def backtest(
    facts: DataFrame, tax: DataFrame, year_count: int, tolerance: float
) -> DataFrame:
    """Backtest revenue estimates for each reported year, using coefficients from the preceding `year_count` years.

    The error is the absolute log ratio of a prediction to reported revenue, and a hit is an error within
    `tolerance`. Raw tax turnover is scored as a baseline to show the improvement from conversion.
    """
    lookback = (
        Window.partitionBy("registry_code")
        .orderBy("report_year")
        .rangeBetween(-year_count, -1)
    )
    estimated = get_comparable_years(facts, tax).withColumns(
        {
            "base_years": F.count("*").over(lookback).cast("int"),
            "estimate": ratio(
                "tax_turnover",
                ratio(
                    F.sum("tax_turnover").over(lookback),
                    F.sum("revenue").over(lookback),
                ),
            ),
        }
    )
    errors = {
        "turnover": F.abs(F.log(ratio("tax_turnover", "revenue"))),
        "estimate": F.abs(F.log(ratio("estimate", "revenue"))),
    }
    return (
        estimated.where(F.col("base_years") > 0)
        .groupBy("report_year", "base_years")
        .agg(
            F.count("*").alias("companies"),
            *(F.avg(error).alias(f"{name}_error") for name, error in errors.items()),
            *(
                F.avg((error <= tolerance).cast("int")).alias(f"{name}_hit_rate")
                for name, error in errors.items()
            ),
        )
    )


def compute_fiscal_year_coefficients(facts: DataFrame, tax: DataFrame) -> DataFrame:
    """Compute each report's coefficient using tax turnover for the twelve months up to its period end.

    Quarterly turnover is prorated evenly over the quarter's three months.
    """
    report_key = ["report_id", "registry_code", "period_end"]
    revenue = (
        facts.dropna(subset=report_key)
        .groupBy(report_key)
        .agg(F.sum("revenue").alias("revenue"))
    )
    end_year = F.year("period_end")
    end_month = F.month("period_end")
    # Explode each fiscal year into the one or two calendar years it overlaps to turn a range join into an equi-join.
    report_years = revenue.withColumn(
        "tax_year",
        F.explode(F.sequence(end_year - (end_month < 12).cast("int"), end_year)),
    )
    quarters = join_skewed(
        report_years,
        aggregate_annual_turnover(tax),
        ["registry_code", "tax_year"],
        "left",
    ).select(
        *report_years.columns,
        F.posexplode(F.array(QUARTER_COLUMNS)).alias("position", "turnover"),
    )
    # Months from the start of the quarter to the end of the fiscal year.
    months_left = (
        (end_year - F.col("tax_year")) * 12 + end_month - 3 * F.col("position")
    )
    overlap = F.least(months_left, F.lit(3)) - F.greatest(months_left - 12, F.lit(0))
    months_covered = F.when(
        (overlap > 0) & F.isnotnull("turnover"), overlap.cast("byte")
    )
    totals = quarters.groupBy(*report_key, "revenue").agg(
        ratio(F.sum(F.col("turnover") * months_covered), F.lit(3)).alias(
            "tax_turnover"
        ),
        F.zeroifnull(F.sum(months_covered)).cast("int").alias("months_covered"),
    )
    return totals.withColumn("coefficient", ratio("tax_turnover", "revenue"))


def estimate_activity_coefficients(
    stakes: DataFrame, tax: DataFrame, iterations: int
) -> DataFrame:
    """Estimate a coefficient per activity from company totals using expectation-maximisation.

    The E-step allocates a company's turnover to its stakes in proportion to the turnover predicted
    by the current coefficients. The M-step sets each coefficient to the activity's allocated
    turnover divided by its revenue.
    """
    stakes_with_tax = checkpoint(
        stakes.join(yearly_tax(tax).where(F.col("tax_turnover") > 0), COMPANY_YEAR)
    )
    revenues = stakes_with_tax.groupBy("activity_code").agg(
        F.sum("revenue").cast("double").alias("activity_revenue")
    )
    initial_coefficients = checkpoint(revenues.withColumn("coefficient", F.lit(1.0)))
    activity_count = initial_coefficients.count()
    # A company-year has at most one stake per activity code, so this key cannot cause partition skew.
    partitioned = cast_decimals_to_double(stakes_with_tax).repartition(*COMPANY_YEAR)
    predicted = F.col("revenue") * F.col("coefficient")
    allocated = F.col("tax_turnover") * ratio(
        predicted, F.sum(predicted).over(Window.partitionBy(COMPANY_YEAR))
    )

    def update_coefficients(coefficients: DataFrame) -> DataFrame:
        return (
            partitioned.join(
                broadcast_if_small(coefficients, activity_count), "activity_code"
            )
            .withColumn("received", allocated)
            .groupBy("activity_code", "activity_revenue")
            .agg(ratio(F.sum("received"), "activity_revenue").alias("coefficient"))
        )

    return iterate(
        update_coefficients, initial_coefficients, iterations
    ).withColumnRenamed("activity_revenue", "revenue")


def _aggregate_company_totals(company_years: DataFrame) -> DataFrame:
    totals = company_years.groupBy("registry_code").agg(
        F.count("*").cast("int").alias("years_used"),
        F.sum("revenue").alias("revenue"),
        F.sum("tax_turnover").alias("tax_turnover"),
    )
    return totals.withColumn("coefficient", ratio("tax_turnover", "revenue"))
