"""Build facts from revenue lines, annual reports and tax rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import conform_to_schema
from sectorscope.operators.joins import join_by_hash, join_skewed
from sectorscope.schemas import ANNUAL_REPORT, REVENUE_FACT, TURNOVER_FACT
from sectorscope.sources.inputs import Delivery

LINE_KEY = ["report_id", "activity_code"]
LINE_VALUES = [*LINE_KEY, "revenue"]
REPORT_VALUES = list(ANNUAL_REPORT)
COMPANY_YEAR = ["registry_code", "report_year"]
MARKET = ["activity_code", "report_year"]


def revenue_facts(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the distinct combinations of revenue lines and their report headers.

    A redelivered row adds nothing, but a restated amount or a second period end adds a fact.
    Both sides are deduplicated before the join, so duplicates never fan out and the result is
    distinct without another shuffle.
    """
    return join_skewed(
        lines.select(LINE_VALUES).distinct(),
        reports.select(REPORT_VALUES).distinct(),
        ["report_id"],
    )


def filter_lines_by_reports(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines belonging to `reports`. Lines have no year column, so use this to filter them by year early."""
    return join_skewed(
        lines, reports.select("report_id").distinct(), ["report_id"], "left_semi"
    )


def turnover_facts(delivery: Delivery) -> DataFrame:
    """Return the revenue facts, enriched with the company's total tax turnover for the report year."""
    reports = with_tax_turnover(
        delivery.reports.select(REPORT_VALUES).distinct(), delivery.tax
    )
    return (
        delivery.lines.select(LINE_VALUES)
        .distinct()
        .join(reports, "report_id")
        .select(*TURNOVER_FACT)
    )


def facts_to_store(delivery: Delivery, existing: DataFrame | None = None) -> DataFrame:
    """Return the `turnover_facts` not in `existing`, using joins tuned for a load that reads the full result.

    If `existing` is given, duplicate lines are dropped after the anti join, when only new facts remain.
    """
    lines = delivery.lines.select(LINE_VALUES).dropna(subset="report_id")
    headers = delivery.reports.select(REPORT_VALUES).dropna(subset="report_id")
    tax_totals = _cast_to_fact_types(
        yearly_tax(delivery.tax.dropna(subset=["registry_code", "tax_year"]))
    )
    reports = join_by_hash(
        _cast_to_fact_types(headers).distinct(), tax_totals, COMPANY_YEAR, "left"
    )
    if existing is None:
        return join_by_hash(
            _cast_to_fact_types(lines).distinct(), reports, ["report_id"]
        ).select(*TURNOVER_FACT)
    facts = join_by_hash(_cast_to_fact_types(lines), reports, ["report_id"]).select(
        *TURNOVER_FACT
    )
    return join_by_hash(
        facts, conform_to_schema(existing, TURNOVER_FACT), facts.columns, "left_anti"
    ).distinct()


def turnover_facts_with_duplicates(delivery: Delivery) -> DataFrame:
    """Return `turnover_facts` without deduplication: one row per matching line and report row."""
    reports = with_tax_turnover(delivery.reports.select(REPORT_VALUES), delivery.tax)
    return (
        delivery.lines.select(LINE_VALUES)
        .join(reports, "report_id")
        .select(*TURNOVER_FACT)
    )


def dated_facts(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the revenue facts with `known_at`, the earliest time both the line and its header had been loaded."""
    first_lines = lines.groupBy(LINE_VALUES).agg(F.min("loaded_at").alias("line_at"))
    first_reports = reports.groupBy(REPORT_VALUES).agg(
        F.min("loaded_at").alias("report_at")
    )
    facts = first_lines.join(first_reports, "report_id")
    return facts.select(
        *REVENUE_FACT, F.greatest("line_at", "report_at").alias("known_at")
    )


def yearly_tax(tax: DataFrame) -> DataFrame:
    """Compute `tax_turnover` per company and year, keyed like the reports. Duplicate rows are included in the sum."""
    grouped = tax.groupBy("registry_code", F.col("tax_year").alias("report_year"))
    return grouped.agg(F.sum("turnover").alias("tax_turnover"))


def with_tax_turnover(df: DataFrame, tax: DataFrame) -> DataFrame:
    """Add `tax_turnover` for each row's company and report year, or null if none was declared."""
    return join_skewed(df, yearly_tax(tax), COMPANY_YEAR, "left")


def yearly_revenue(facts: DataFrame) -> DataFrame:
    """Sum `revenue` per company and report year across all activities."""
    return facts.groupBy(COMPANY_YEAR).agg(F.sum("revenue").alias("revenue"))


def market_stakes(facts: DataFrame) -> DataFrame:
    """Sum `revenue` per company and market (activity and year), keeping only positive totals.

    Shares, ranks and ratios are only meaningful for positive amounts with a known company and
    market, so the market analyses use these totals (stakes) rather than the raw facts.
    """
    key = [*MARKET, "registry_code"]
    return (
        facts.dropna(subset=key)
        .groupBy(key)
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue") > 0)
    )


def _cast_to_fact_types(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, {name: TURNOVER_FACT[name] for name in df.columns})
