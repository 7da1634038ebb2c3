"""The closest competitors of each sector's largest company.

The overlap of two companies is the smaller of their revenues, summed over their shared activities.
Joining every leader to every company in a high-frequency activity would multiply its rows by
hundreds. This top-k search instead prunes pairs that provably can't rank in the top `k`, so the
result is exact:

1. A few seed stakes per activity give each leader a threshold that at least `k` rivals meet.
2. Stakes are blocked by magnitude. A block is joined only if its upper bound meets the threshold.
3. The exact overlap is computed for companies whose own upper bound meets the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import top_k_per_group
from sectorscope.scratch import checkpoint, materialize

_STAKE_KEY = ["rival_code", "activity_code"]
_BLOCKING_KEY = ["activity_code", "magnitude", "is_seed"]
_PAIR_KEY = ["leader_code", "rival_code"]


def leader_rivals(stakes: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rivals by overlap for each company with the largest stake in an activity.

    `stakes` must cover a single year. Ties among leaders and rivals are broken by lowest registry code.
    """
    rivals = materialize(_with_remaining_revenue(stakes))
    seeds = materialize(_select_seed_stakes(rivals, k))
    leaders = top_k_per_group(
        seeds, ["activity_code"], [F.desc("revenue"), "rival_code"], 1
    )
    leader_stakes = materialize(
        rivals.join(leaders, "rival_code", "left_semi")
        .select("rival_code", "activity_code", "revenue", "remainder")
        .toDF("leader_code", "activity_code", "own_revenue", "own_remainder")
    )
    kth_rivals = _select_top_rivals(
        leader_stakes.join(seeds, "activity_code"), k
    ).where(F.col("rank_no") == k)
    thresholds = kth_rivals.select(
        "leader_code", _rival_sort_key(F.col("overlap")).alias("bar")
    )
    candidates = _generate_candidate_pairs(
        leader_stakes.join(thresholds, "leader_code", "left"), rivals, seeds
    )
    shared_stakes = candidates.join(leader_stakes, "leader_code").join(
        rivals, _STAKE_KEY
    )
    return _select_top_rivals(shared_stakes, k).select(
        "leader_code", "rank_no", "rival_code", "shared_activities", "overlap"
    )


def _select_seed_stakes(rivals: DataFrame, k: int) -> DataFrame:
    """Select the stakes that would be a leader's top `k` rivals based on a single activity."""
    largest_stakes = top_k_per_group(
        rivals, ["activity_code"], [F.desc("revenue"), "rival_code"], k + 1
    )
    # Overlap is capped at the leader's revenue, so larger stakes tie and the lowest codes rank first.
    lowest_codes = top_k_per_group(
        rivals, ["activity_code", "magnitude"], ["rival_code"], k + 1
    )
    return largest_stakes.unionByName(lowest_codes).drop("rank_no").distinct()


def _generate_candidate_pairs(
    leader_stakes: DataFrame, rivals: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return leader-rival pairs whose overlap upper bound meets the leader's threshold (`bar`), if any."""
    upper_bound = F.least("own_revenue", "revenue") + F.least(
        "own_remainder", "remainder"
    )
    meets_threshold = F.isnull("bar") | (_rival_sort_key(upper_bound) <= F.col("bar"))
    seed_flags = seeds.select(*_STAKE_KEY, F.lit(True).alias("is_seed"))
    flagged_rivals = rivals.join(seed_flags, _STAKE_KEY, "left").fillna(
        {"is_seed": False}
    )
    # The best value of each column gives an upper bound for every stake in the block.
    block_bounds = flagged_rivals.groupBy(_BLOCKING_KEY).agg(
        F.max("revenue").alias("revenue"),
        F.max("remainder").alias("remainder"),
        F.min("rival_code").alias("rival_code"),
    )
    candidate_blocks = (
        leader_stakes.join(block_bounds, "activity_code")
        .where(meets_threshold)
        .drop("revenue", "remainder", "rival_code")
    )
    return (
        flagged_rivals.join(candidate_blocks, _BLOCKING_KEY)
        .where(meets_threshold)
        .select(_PAIR_KEY)
        .distinct()
    )


def _with_remaining_revenue(stakes: DataFrame) -> DataFrame:
    """Add `remainder`, the company's revenue in higher-frequency activities, to each stake.

    At the least frequent activity that two companies share, the remainders bound the rest of their
    overlap. In the most frequent activity they are zero, so the bound is tight where skew is worst.
    """
    stakes = checkpoint(
        stakes.select(
            F.col("registry_code").alias("rival_code"), "activity_code", "revenue"
        )
    )
    frequency_window = Window.partitionBy("rival_code").orderBy(
        F.desc("count"), "activity_code"
    )
    remainder = F.sum("revenue").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return join_skewed(
        stakes, stakes.groupBy("activity_code").count(), ["activity_code"]
    ).select(
        *_STAKE_KEY,
        "revenue",
        F.zeroifnull(remainder).alias("remainder"),
        F.floor(F.log2("revenue")).alias("magnitude")
    )


def _rival_sort_key(overlap: Column) -> Column:
    """Build a sort key that orders rivals by descending overlap, then by code."""
    return F.struct((-overlap).alias("shortfall"), "rival_code")


def _select_top_rivals(shared_stakes: DataFrame, k: int) -> DataFrame:
    pairs = shared_stakes.where(F.col("leader_code") != F.col("rival_code")).groupBy(
        _PAIR_KEY
    )
    overlap = F.sum(F.least("own_revenue", "revenue"))
    overlaps = pairs.agg(
        F.count("*").cast("int").alias("shared_activities"), overlap.alias("overlap")
    )
    return top_k_per_group(
        overlaps, ["leader_code"], [F.desc("overlap"), "rival_code"], k
    )
