"""Company rankings, market shares and concentration. A market is one activity in one year.

The data is skewed: one market may hold a third of all stakes. These functions therefore never sort a whole
market in one task or compare its companies pairwise; ranks and sums come from `operators.slices`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.amounts import ratio, sum_where
from sectorscope.operators.joins import broadcast_if_small, join_skewed
from sectorscope.operators.ranking import top_k_per_group, previous_year_value
from sectorscope.operators.slices import (
    exact_percentiles,
    number_by_amount,
    rank_amounts,
    running_totals,
    sort_key,
)
from sectorscope.scratch import checkpoint
from sectorscope.star.facts import COMPANY_YEAR, MARKET

BENCHMARK_PERCENTILES = {
    "p10": 0.10,
    "p25": 0.25,
    "p50": 0.50,
    "p75": 0.75,
    "p90": 0.90,
}


def revenue_rank_order() -> list[Column]:
    """Return the sort order for all company rankings: revenue descending, then registry code."""
    return [F.desc_nulls_last("revenue"), F.asc("registry_code")]


def get_top_facts(
    facts: DataFrame, companies: DataFrame, year: int, k: int
) -> DataFrame:
    """Return the year's top `k` fact rows by revenue for known companies. Each company activity is a separate entry."""
    year_facts = facts.where(F.col("report_year") == year).select(
        "registry_code", "revenue", "report_year"
    )
    matched = join_skewed(
        year_facts, companies.select("registry_code"), ["registry_code"], "left_semi"
    )
    top_facts = broadcast_if_small(
        checkpoint(matched.orderBy(revenue_rank_order()).limit(k)), k
    )
    # The semi-join is pushed down to the scan, so company names are resolved only for the top k rows.
    with_names = companies.join(top_facts, "registry_code", "left_semi").join(
        top_facts, "registry_code"
    )
    ranked = top_k_per_group(with_names, ["report_year"], revenue_rank_order(), k)
    return ranked.select(
        "rank_no", "registry_code", "company_name", "revenue", "report_year"
    )


def get_top_companies(facts: DataFrame, companies: DataFrame, k: int) -> DataFrame:
    """Return the top `k` known companies per market, ranked by their revenue in that market."""
    matched = join_skewed(
        aggregate_company_revenue(facts),
        companies.select("registry_code"),
        ["registry_code"],
        "left_semi",
    )
    with_names = join_skewed(
        top_k_per_group(matched, MARKET, revenue_rank_order(), k),
        companies,
        ["registry_code"],
    )
    return with_names.select(
        *MARKET, "rank_no", "registry_code", "company_name", "revenue"
    )


def aggregate_company_revenue(facts: DataFrame) -> DataFrame:
    """Sum each company's revenue per market. Unlike stakes, the result includes zero and negative totals."""
    valid_facts = facts.dropna(subset=[*MARKET, "registry_code", "revenue"])
    return valid_facts.groupBy(*MARKET, "registry_code").agg(
        F.sum("revenue").alias("revenue")
    )


def compute_market_shares(stakes: DataFrame) -> DataFrame:
    """Compute each stake's market share, rank and previous-year rank. Ties share a rank."""
    return rank_amounts(stakes, MARKET, "revenue").select(
        *MARKET,
        "registry_code",
        "revenue",
        ratio("revenue", "group_amount").alias("market_share"),
        "rank_no",
        ratio("running_amount", "group_amount").alias("cumulative_share"),
        previous_year_value("rank_no", ["registry_code", "activity_code"]).alias(
            "previous_rank"
        ),
    )


def compute_market_concentration(stakes: DataFrame) -> DataFrame:
    """Compute each market's Herfindahl-Hirschman index, top-4 and top-10 shares, and Gini coefficient."""
    rows_below = F.col("place") - 1
    rows_above = F.col("group_rows") - F.col("place")
    total = F.sum("revenue")
    sum_of_squares = F.sum(F.col("revenue").cast("double") ** 2)
    # In the sum of pairwise differences, a stake is added once per smaller stake and subtracted once per larger one.
    pairwise_diff_sum = F.sum(F.col("revenue") * (rows_below - rows_above))
    return (
        number_by_amount(stakes, MARKET, "revenue", "place")
        .groupBy(MARKET)
        .agg(
            F.count("*").alias("companies"),
            (10_000 * ratio(sum_of_squares, total.cast("double") ** 2)).alias("hhi"),
            ratio(sum_where(rows_above < 4, "revenue"), total).alias("top4_share"),
            ratio(sum_where(rows_above < 10, "revenue"), total).alias("top10_share"),
            (ratio(pairwise_diff_sum, total) / F.count("*")).alias("gini"),
        )
    )


def compute_size_benchmarks(stakes: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of company revenue in each market."""
    return exact_percentiles(stakes, MARKET, "revenue", BENCHMARK_PERCENTILES).select(
        *MARKET,
        F.col("group_rows").alias("companies"),
        ratio("group_amount", "group_rows").alias("mean_revenue"),
        *BENCHMARK_PERCENTILES,
    )


def size_peers(stakes: DataFrame, factor: int = 2) -> DataFrame:
    """Compute the count and total revenue of each stake's peers: competitors at most `factor` times larger or smaller.

    Uses a sweep line over the intervals `[revenue, factor * revenue]`; peers are stakes whose intervals
    overlap. Intervals never nest, so once the endpoints are sorted, each peer has exactly one endpoint
    between a stake's own two. The result follows from the difference in running totals at those two endpoints.
    """
    is_upper = F.col("is_upper")
    position = F.when(is_upper, F.col("revenue") * factor).otherwise(F.col("revenue"))
    endpoints = stakes.withColumn(
        "is_upper", F.explode(F.lit([False, True]))
    ).withColumns(
        {"rough_position": sort_key(position), "position": position, "ends": F.lit(1)}
    )
    sort_columns = ["rough_position", "position", "is_upper", "registry_code"]

    def sum_over_interval(running_column: str) -> Column:
        return F.sum(
            F.when(is_upper, F.col(running_column)).otherwise(-F.col(running_column))
        )

    return (
        running_totals(endpoints, MARKET, sort_columns, ["ends", "revenue"])
        .groupBy(*MARKET, "registry_code", "revenue")
        .agg(
            (sum_over_interval("running_ends") - 1).alias("peer_count"),
            (sum_over_interval("running_revenue") - F.col("revenue")).alias(
                "peer_revenue"
            ),
        )
    )


def compute_diversification(stakes: DataFrame) -> DataFrame:
    """Compute revenue diversification per company-year and flag changes in the largest activity.

    `effective_activities` is the inverse HHI: the number of equal-sized activities with the same concentration.
    """
    total = F.sum("revenue")
    metrics = stakes.groupBy(COMPANY_YEAR).agg(
        F.count("*").cast("int").alias("activities"),
        total.alias("revenue"),
        largest_activity().alias("top_activity"),
        ratio(F.max("revenue"), total).alias("top_share"),
        ratio(
            total.cast("double") ** 2, F.sum(F.col("revenue").cast("double") ** 2)
        ).alias("effective_activities"),
    )
    return metrics.withColumn(
        "top_changed",
        F.col("top_activity") != previous_year_value("top_activity", ["registry_code"]),
    )


def largest_activity() -> Column:
    """Return an aggregate expression for the activity of the largest stake, breaking ties by smallest code."""
    return F.min(F.struct(-F.col("revenue"), "activity_code"))["activity_code"]
