"""Graph and co-occurrence analysis of activities linked by shared companies, and companies linked by shared names."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.amounts import ratio
from sectorscope.operators.baskets import (
    frequent_itemsets,
    item_counts,
    pair_counts,
    weighted_baskets,
)
from sectorscope.operators.components import connected_components
from sectorscope.operators.joins import broadcast_if_small, join_skewed
from sectorscope.operators.loops import iterate
from sectorscope.scratch import checkpoint


def find_cooccurring_activities(stakes: DataFrame, min_shared: int) -> DataFrame:
    """Find, per year, the activity pairs shared by at least `min_shared` companies.

    `jaccard` is the number of companies in both activities divided by the number in either. `lift` is
    the ratio of observed co-occurrence to that expected if the activities were independent.
    """
    year_key = ["report_year"]
    baskets = checkpoint(
        weighted_baskets(stakes, "registry_code", "activity_code", year_key)
    )
    company_counts = baskets.groupBy(year_key).agg(F.sum("owners").alias("companies"))
    shared_count = F.col("shared_companies")
    count_a = F.col("in_a")
    count_b = F.col("in_b")
    return join_skewed(
        _count_cooccurrences(baskets, year_key, min_shared), company_counts, year_key
    ).select(
        *year_key,
        "activity_a",
        "activity_b",
        shared_count,
        ratio(shared_count, count_a + count_b - shared_count).alias("jaccard"),
        (ratio(shared_count, count_a) / ratio(count_b, "companies")).alias("lift"),
    )


def cluster_activities(
    stakes: DataFrame, min_shared: int, inverse_min_jaccard: int
) -> DataFrame:
    """Cluster activities into broader markets using connected components over companies shared across all years.

    Two activities are linked if they share at least `min_shared` companies and their Jaccard
    similarity is at least `1 / inverse_min_jaccard`.
    """
    baskets = checkpoint(weighted_baskets(stakes, "registry_code", "activity_code"))
    shared_count = F.col("shared_companies")
    edges = _count_cooccurrences(baskets, [], min_shared).where(
        inverse_min_jaccard * shared_count
        >= F.col("in_a") + F.col("in_b") - shared_count
    )
    clusters = connected_components(
        item_counts(baskets).select("item"), edges.select("activity_a", "activity_b")
    )
    return clusters.toDF("activity_code", "cluster_code", "cluster_size")


def group_companies_by_shared_name(tax: DataFrame) -> DataFrame:
    """Group registry codes that are transitively linked by shared names, to identify likely successor companies.

    Names are trimmed and lowercased before comparison. Each code is linked only to the smallest
    code with that name, so a very common name adds one edge per code rather than one per pair.
    """
    normalised_name = F.lower(F.trim("company_name")).alias("name")
    company_names = checkpoint(
        tax.dropna(subset=["registry_code"])
        .select("registry_code", normalised_name)
        .distinct()
    )
    valid_names = company_names.where(F.col("name") != "")
    name_stats = valid_names.groupBy("name").agg(
        F.min("registry_code").alias("first_code"), F.count("*").alias("codes")
    )
    edges = join_skewed(
        valid_names, name_stats.where(F.col("codes") > 1), ["name"]
    ).select("registry_code", "first_code")
    groups = connected_components(
        company_names.select("registry_code").distinct(), edges
    )
    return groups.toDF("registry_code", "group_code", "group_size")


def find_frequent_activity_sets(
    lines: DataFrame, min_reports: int, inverse_min_support: int
) -> DataFrame:
    """Find activity sets that occur in at least `min_reports` reports, with support of at least `1 / inverse_min_support`."""
    valid_lines = lines.dropna(subset=["report_id", "activity_code"])
    baskets = checkpoint(weighted_baskets(valid_lines, "report_id", "activity_code"))
    total_reports = baskets.agg(F.sum("owners")).first()[0] or 0
    return frequent_itemsets(
        baskets, max(min_reports, math.ceil(total_reports / inverse_min_support))
    ).select(
        F.array_join("item_set", ",").alias("activity_set"),
        F.size("item_set").alias("set_size"),
        F.col("owners").alias("report_count"),
        ratio("owners", F.lit(total_reports)).alias("support"),
    )


def compute_personalised_pagerank(
    stakes: DataFrame, activity_code: str, steps: int, damping: float
) -> DataFrame:
    """Compute personalised PageRank from a source activity on the bipartite graph whose edges are one year's stakes.

    High-scoring activities are adjacent markets, and high-scoring companies outside the source
    activity are indirect competitors. Returns no rows if the source activity has no stakes.
    """
    if steps < 1:
        raise ValueError("the walk needs at least one step")
    weighted_edges = checkpoint(
        stakes.select("registry_code", "activity_code", F.col("revenue").cast("double"))
    )
    activities = checkpoint(
        weighted_edges.groupBy("activity_code").agg(
            F.sum("revenue").alias("activity_revenue")
        )
    )
    is_source = F.col("activity_code") == activity_code
    activity_count, source_count = activities.agg(
        F.count("*"), F.count_if(is_source)
    ).first()
    # A company has at most one stake per activity code, so this key cannot cause partition skew.
    edges = weighted_edges.repartition("registry_code")
    company_window = Window.partitionBy("registry_code")
    restart = (1 - damping) * is_source.cast("double")
    company_contrib = (
        damping * F.col("score") * F.col("revenue") / F.col("activity_revenue")
    )
    activity_contrib = (
        damping
        * F.sum(company_contrib).over(company_window)
        * F.col("revenue")
        / F.sum("revenue").over(company_window)
    )

    def join_scores_to_edges(scores: DataFrame) -> DataFrame:
        return edges.join(broadcast_if_small(scores, activity_count), "activity_code")

    def propagate_two_steps(scores: DataFrame) -> DataFrame:
        contribs = (
            join_scores_to_edges(scores)
            .withColumn("back", activity_contrib)
            .groupBy("activity_code", "activity_revenue")
        )
        return contribs.agg((F.sum("back") + restart).alias("score"))

    def compute_activity_scores(step: int) -> DataFrame:
        # Scores propagate from activities to companies and back, so odd and even steps are independent.
        initial_scores = activities.withColumn(
            "score", restart if step % 2 else is_source.cast("double")
        )
        return iterate(propagate_two_steps, initial_scores, step // 2)

    company_scores = (
        join_scores_to_edges(compute_activity_scores(steps - 1))
        .groupBy("registry_code")
        .agg(F.sum(company_contrib))
    )
    scores = company_scores.select(F.lit("company"), "*").union(
        compute_activity_scores(steps).select(
            F.lit("activity"), "activity_code", "score"
        )
    )
    return scores.toDF("node_type", "node_code", "score").where(F.lit(source_count > 0))


def _count_cooccurrences(
    baskets: DataFrame, group_columns: list[str], min_shared: int
) -> DataFrame:
    """Count the companies in both activities of each pair (`shared_companies`) and in each one (`in_a`, `in_b`)."""
    activity_counts = item_counts(baskets, group_columns)
    pairs = pair_counts(baskets, group_columns).toDF(
        *group_columns, "activity_a", "activity_b", "shared_companies"
    )
    pairs = pairs.where(F.col("shared_companies") >= min_shared)
    for side in "ab":
        pairs = pairs.join(
            activity_counts.toDF(*group_columns, f"activity_{side}", f"in_{side}"),
            [*group_columns, f"activity_{side}"],
        )
    return pairs
