"""Approximate nearest-neighbour search for companies, by cosine similarity of their revenue per activity.

Most companies have thousands of matches and need only a few, so the search has two stages:

1. Blocking: companies with the same top activities, in similar proportions, share a grid cell. Each
   is compared only with the few members that have the least revenue outside those activities.
2. Sorted neighbourhood: all companies are sorted several times by different weighted MinHash signatures,
   which places similar profiles together. Those with too few matches are compared with their neighbours.

The number of comparisons per company is therefore bounded, regardless of market size.
Every match is verified by its exact cosine similarity, but a few matches may be missed.

Both stages fan out after a shuffle, which Spark can't account for when it sizes partitions.
The partition count is therefore derived from the number of stakes, keeping the rows per task bounded.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import top_k_per_group
from sectorscope.operators.slices import with_neighbours
from sectorscope.scratch import materialize
from sectorscope.session import partitions_for

NUM_SORT_ORDERS = 16
NEIGHBOURS_PER_SIDE = 4

_HASHES_PER_ORDER = 8
_SHALLOW_PREFIX_DEPTH = 3
_DEEPEST_PREFIX_PURITY = 0.99
_TOLERANCE = 1e-9
_PAIR_KEY = ["registry_code", "match_code"]


def find_similar_companies(
    stakes: DataFrame,
    k: int,
    min_similarity: float,
    num_orders: int = NUM_SORT_ORDERS,
    neighbours_per_side: int = NEIGHBOURS_PER_SIDE,
) -> DataFrame:
    """Return up to `k` matches per company from one year's stakes, ranked by descending similarity.

    The second stage checks `neighbours_per_side` in each of `num_orders` sort orders. Higher values improve recall.
    """
    if not math.sqrt(0.5) < min_similarity <= 1:
        raise ValueError("min_similarity must lie between the square root of 1/2 and 1")
    weights = materialize(_normalise_weights(stakes))
    num_partitions = _estimate_task_count(weights, num_orders)
    by_company = weights.repartition(num_partitions, "registry_code")
    profiles = materialize(_build_profiles(by_company))
    blocking_matches = materialize(
        _score_and_filter_candidates(
            _generate_blocking_candidates(by_company, k, min_similarity),
            profiles,
            min_similarity,
            num_partitions,
        )
    )
    match_status = blocking_matches.groupBy("registry_code").agg(
        (F.count("*") >= k).alias("is_served")
    )
    neighbour_candidates = generate_neighbour_candidates(
        weights.join(match_status, "registry_code", "left"),
        num_orders,
        neighbours_per_side,
    )
    matches = blocking_matches.unionByName(
        _score_and_filter_candidates(
            neighbour_candidates, profiles, min_similarity, num_partitions
        )
    )
    deduplicated = matches.repartition(num_partitions, "registry_code").distinct()
    ranked = top_k_per_group(
        deduplicated,
        ["registry_code"],
        [F.desc("similarity"), "match_code"],
        k,
        "match_no",
    )
    return ranked.select("registry_code", "match_no", "match_code", "similarity")


def generate_neighbour_candidates(
    weights: DataFrame,
    num_orders: int = NUM_SORT_ORDERS,
    neighbours_per_side: int = NEIGHBOURS_PER_SIDE,
) -> DataFrame:
    """Generate up to `2 * num_orders * neighbours_per_side` pairs per company whose `is_served` is false or null.

    Each weighted MinHash samples one of a company's activities with probability equal to its squared
    weight, using the same random draws for all companies. Each sort order uses several hashes as its key.
    """

    def weighted_minhash(index: int) -> Column:
        activity_hash = F.xxhash64("activity_code", "order_no", F.lit(index))
        exponential_draw = (
            -F.log((F.shiftrightunsigned(activity_hash, 11) + 0.5) / 2**53)
            / F.col("weight") ** 2
        )
        return F.min_by(F.hash(activity_hash), exponential_draw).alias(f"pick_{index}")

    num_partitions = _estimate_task_count(weights, num_orders)
    order_numbers = F.explode(F.sequence(F.lit(1), F.lit(num_orders)))
    replicated = weights.repartition(
        num_partitions, "registry_code", "is_served"
    ).withColumn("order_no", order_numbers)
    signatures = replicated.groupBy("registry_code", "is_served", "order_no").agg(
        *map(weighted_minhash, range(_HASHES_PER_ORDER))
    )
    sort_keys = [
        *(f"pick_{index}" for index in range(1, _HASHES_PER_ORDER)),
        F.hash("registry_code", "order_no"),
    ]
    neighbourhoods = with_neighbours(
        materialize(signatures),
        ["order_no", "pick_0"],
        sort_keys,
        "registry_code",
        neighbours_per_side,
        num_partitions,
    )
    needing_matches = neighbourhoods.where(~F.col("is_served").eqNullSafe(True))
    pairs = needing_matches.select(
        "registry_code", F.explode("neighbours").alias("match_code")
    )
    return pairs.where(F.col("registry_code") != F.col("match_code"))


def _estimate_task_count(weights: DataFrame, num_orders: int) -> int:
    return partitions_for(weights.sparkSession, weights.count() * num_orders)


def _build_profiles(weights: DataFrame) -> DataFrame:
    profile = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("activity_code", "weight")))
    )
    return weights.groupBy("registry_code").agg(profile.alias("profile"))


def _normalise_weights(stakes: DataFrame) -> DataFrame:
    revenue = F.col("revenue").cast("double")
    l2_norm = F.sqrt(F.sum(revenue**2).over(Window.partitionBy("registry_code")))
    return stakes.select(
        "registry_code", "activity_code", (revenue / l2_norm).alias("weight")
    )


def _generate_blocking_candidates(
    weights: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Pair each company with the highest-purity members of its grid cells."""
    # Cell width shrinks with prefix length, so any two prefixes in a cell are close enough to match.
    cell_width = F.sqrt(2 * (1 - min_similarity + _TOLERANCE) / F.size("head")) * F.col(
        "purity"
    )
    quantised_prefix = F.transform(
        "head",
        lambda item: F.struct(
            item["activity_code"], F.rint(item["weight"] / cell_width)
        ),
    )
    prefixes = _build_activity_prefixes(weights, min_similarity - _TOLERANCE)
    members = materialize(
        prefixes.select(
            "registry_code",
            "purity",
            F.xxhash64(F.sort_array(quantised_prefix)).alias("cell"),
        )
    )
    top_members = top_k_per_group(
        members, ["cell"], [F.desc("purity"), "registry_code"], k + 1
    )
    return join_skewed(
        members,
        top_members.select("cell", F.col("registry_code").alias("match_code")),
        ["cell"],
    ).select(_PAIR_KEY)


def _build_activity_prefixes(weights: DataFrame, min_purity: float) -> DataFrame:
    """Build prefixes (`head`) of each company's activities, ordered by descending weight.

    `purity` is the cosine similarity between a prefix and the full profile. The longest prefix covers
    nearly the full profile, regardless of its size, so that similar companies always share a cell.
    """
    weight_window = Window.partitionBy("registry_code").orderBy(
        F.desc("weight"), "activity_code"
    )
    purity, depth = F.col("purity"), F.col("depth")
    ranked = weights.withColumns(
        {
            "depth": F.row_number().over(weight_window),
            "purity": F.sqrt(F.sum(F.col("weight") ** 2).over(weight_window)),
        }
    )
    target_purity = max(_DEEPEST_PREFIX_PURITY, min_purity)
    truncated = ranked.withColumn(
        "earlier", F.lag("purity", default=0.0).over(weight_window)
    ).where(F.col("earlier") < target_purity)
    is_prefix_end = (purity >= target_purity) | (
        (purity >= min_purity) & (depth <= _SHALLOW_PREFIX_DEPTH)
    )
    companies = truncated.groupBy("registry_code").agg(
        F.sort_array(F.collect_list(F.struct(depth, "activity_code", "weight"))).alias(
            "items"
        ),
        F.collect_list(F.when(is_prefix_end, F.struct(depth, purity))).alias("ends"),
    )
    prefix_ends = companies.select("*", F.inline("ends"))
    return prefix_ends.select(
        "registry_code", purity, F.slice("items", 1, depth).alias("head")
    )


def _score_and_filter_candidates(
    candidates: DataFrame,
    profiles: DataFrame,
    min_similarity: float,
    num_partitions: int,
) -> DataFrame:
    non_self_pairs = candidates.where(F.col("registry_code") != F.col("match_code"))
    pairs = non_self_pairs.repartition(num_partitions, "registry_code").distinct()
    profile_pairs = pairs.join(profiles, "registry_code").join(
        profiles.toDF("match_code", "match_profile"), "match_code"
    )
    products = F.transform_values(
        "profile",
        lambda code, weight: weight * F.zeroifnull(F.col("match_profile")[code]),
    )
    cosine = F.aggregate(
        F.map_values(products), F.lit(0.0), lambda total, product: total + product
    )
    scored = profile_pairs.select(
        *_PAIR_KEY, F.least(cosine, F.lit(1.0)).alias("similarity")
    )
    return scored.where(F.col("similarity") >= min_similarity)
