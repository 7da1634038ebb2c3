"""Jobs for sector and competitor analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sectorscope.analytics import (
    markets,
    networks,
    rivals,
    sectors,
    similarity,
    sketches,
)
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.plans.common import (
    FIRST_REPORT_YEAR,
    HOSTING,
    LAST_REPORT_YEAR,
    SOFTWARE,
    load_facts,
    load_revenue_lines,
    load_annual_reports,
    load_stakes,
    load_star,
    load_tax_rows,
)
from sectorscope.star.facts import dated_facts
from sectorscope.warehouse import Warehouse


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per activity and year."""
    return cast_decimals_to_double(
        sectors.compute_revenue_trend(load_facts(spark, data_dir, as_stored=True))
    )


def chosen_sector_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    activity_codes: Sequence[str] = (SOFTWARE, HOSTING),
    first_year: int = FIRST_REPORT_YEAR,
    last_year: int = LAST_REPORT_YEAR,
) -> DataFrame:
    """Compute annual revenue and company counts for the given activities."""
    return cast_decimals_to_double(
        sectors.compute_trend_for_activities(
            load_facts(spark, data_dir), activity_codes, first_year, last_year
        )
    )


def sector_trend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector totals as of each load date, showing the effect of late-arriving reports."""
    facts = dated_facts(
        load_revenue_lines(spark, data_dir), load_annual_reports(spark, data_dir)
    )
    return cast_decimals_to_double(sectors.compute_trend_by_load_date(facts))


def sector_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_REPORT_YEAR,
    last_year: int = LAST_REPORT_YEAR,
    years_ahead: int = 3,
) -> DataFrame:
    """Forecast each sector's revenue by extrapolating its fitted growth rate."""
    return sectors.forecast_exponential_trend(
        load_facts(spark, data_dir), first_year, last_year, years_ahead
    )


def nace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual revenue and company counts to every level of the activity classification."""
    return cast_decimals_to_double(
        sectors.roll_up_by_classification(load_facts(spark, data_dir))
    )


def main_activity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in sector totals from attributing all of a company's revenue to its main activity."""
    return cast_decimals_to_double(
        sectors.main_activity_bias(
            load_revenue_lines(spark, data_dir), load_annual_reports(spark, data_dir)
        )
    )


def sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year, like-for-like and compound growth per sector."""
    return cast_decimals_to_double(
        sectors.compute_sector_growth(load_stakes(spark, data_dir))
    )


def sector_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's annual change by entering, exiting and continuing companies."""
    return cast_decimals_to_double(
        sectors.compute_entry_and_exit(load_stakes(spark, data_dir))
    )


def entrant_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort survival by sector and entry year."""
    return cast_decimals_to_double(
        sectors.compute_cohort_survival(load_stakes(spark, data_dir))
    )


def county_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market sizes and sector specialisation per county."""
    return cast_decimals_to_double(
        sectors.compute_county_specialisation(
            load_stakes(spark, data_dir), load_tax_rows(spark, data_dir)
        )
    )


def approx_sector_company_counts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per sector and year, and use the sketches to estimate distinct company counts."""
    table = Warehouse(spark, warehouse_dir).table(sketches.COMPANY_SKETCHES)
    table.replace(sketches.build_company_sketches(load_facts(spark, data_dir)))
    return sketches.estimate_company_counts(table.read())


def top_turnover_rows(
    spark: SparkSession, data_dir: str, *, year: int = LAST_REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Return the top `k` fact rows by revenue for `year`, with company names."""
    facts = load_facts(spark, data_dir, year, as_stored=True)
    companies = load_star(spark, data_dir).dim_company
    return cast_decimals_to_double(markets.get_top_facts(facts, companies, year, k))


def top_companies_in_sector(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top `k` companies by revenue per sector and year."""
    facts = load_facts(spark, data_dir)
    companies = load_star(spark, data_dir).dim_company
    return cast_decimals_to_double(markets.get_top_companies(facts, companies, k))


def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's market share and rank per sector and year."""
    return cast_decimals_to_double(
        markets.compute_market_shares(load_stakes(spark, data_dir))
    )


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration per sector and year."""
    return markets.compute_market_concentration(load_stakes(spark, data_dir))


def sector_size_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue benchmarks for small, typical and large companies per sector and year."""
    return markets.compute_size_benchmarks(load_stakes(spark, data_dir))


def size_peers(spark: SparkSession, data_dir: str, *, factor: int = 2) -> DataFrame:
    """Count each company's similarly sized competitors per sector and year."""
    return cast_decimals_to_double(
        markets.size_peers(load_stakes(spark, data_dir), factor)
    )


def company_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue diversification across activities per company and year."""
    return cast_decimals_to_double(
        markets.compute_diversification(load_stakes(spark, data_dir))
    )


def leader_rivals(
    spark: SparkSession, data_dir: str, *, year: int = LAST_REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Find each sector leader's closest competitors across all of its activities."""
    return cast_decimals_to_double(
        rivals.leader_rivals(load_stakes(spark, data_dir, year), k)
    )


def similar_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_REPORT_YEAR,
    k: int = 5,
    min_similarity: float = 0.9,
) -> DataFrame:
    """For each company, find up to `k` companies with a similar activity mix."""
    return similarity.find_similar_companies(
        load_stakes(spark, data_dir, year), k, min_similarity
    )


def adjacent_activities(
    spark: SparkSession, data_dir: str, *, min_shared: int = 2
) -> DataFrame:
    """Find activity pairs that co-occur within companies and compute their lift."""
    return networks.find_cooccurring_activities(
        load_stakes(spark, data_dir), min_shared
    )


def frequent_activity_sets(
    spark: SparkSession, data_dir: str, *, min_reports: int = 5, one_in: int = 2000
) -> DataFrame:
    """Mine frequent activity itemsets of any size from annual reports."""
    return networks.find_frequent_activity_sets(
        load_revenue_lines(spark, data_dir), min_reports, one_in
    )


def activity_clusters(
    spark: SparkSession, data_dir: str, *, min_shared: int = 2, one_in: int = 10
) -> DataFrame:
    """Cluster activities into broader markets based on shared companies."""
    return networks.cluster_activities(load_stakes(spark, data_dir), min_shared, one_in)


def related_market_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    activity_code: str = SOFTWARE,
    year: int = LAST_REPORT_YEAR,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score companies and activities by proximity to `activity_code` using personalised PageRank."""
    return networks.compute_personalised_pagerank(
        load_stakes(spark, data_dir, year), activity_code, steps, damping
    )


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry codes by shared company names to identify likely successors."""
    return networks.group_companies_by_shared_name(load_tax_rows(spark, data_dir))
