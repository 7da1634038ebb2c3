"""Market basket analysis: item co-occurrence counts and frequent itemsets.

Items come from a code list, such as the activity classification, so basket size is bounded by
that list and does not grow with the data. Baskets are never self-joined, identical baskets are
exploded once, and large baskets are split into chunks that are exploded in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import union_by_name
from sectorscope.scratch import materialize
from sectorscope.session import shuffle_partitions

_ITEMS_PER_CHUNK = 64


def build_baskets(
    df: DataFrame, owner_column: str, item_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Collect each owner's distinct items into a sorted `items` array."""
    return df.groupBy(*group_by, owner_column).agg(
        F.sort_array(F.collect_set(item_column)).alias("items")
    )


def merge_identical_baskets(
    baskets: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate baskets by `items` and count the `owners` of each."""
    return baskets.groupBy(*group_by, "items").agg(F.count("*").alias("owners"))


def weighted_baskets(
    df: DataFrame, owner_column: str, item_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Build deduplicated baskets weighted by owner count, as input for the counting functions."""
    return merge_identical_baskets(
        build_baskets(df, owner_column, item_column, group_by), group_by
    )


def item_counts(baskets: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the `owners` of each `item`."""
    items = baskets.select(*group_by, F.explode("items").alias("item"), "owners")
    return items.groupBy(*group_by, "item").agg(F.sum("owners").alias("owners"))


def pair_counts(baskets: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the `owners` of each item pair, where `item_a` < `item_b`."""
    return (
        _explode_item_pairs(baskets)
        .groupBy(*group_by, "item_a", "item_b")
        .agg(F.sum("owners").alias("owners"))
    )


def frequent_itemsets(baskets: DataFrame, min_owners: int) -> DataFrame:
    """Find every sorted `item_set` of two or more items whose support (`owners`) is at least `min_owners`.

    As in Apriori, itemsets grow by one item per pass. A basket generates a candidate only if it contains
    both frequent subsets formed by dropping one of the candidate's last two items. Unlike a prefix
    tree, this handles baskets that contain nearly the whole code list.
    """
    frontier = baskets.select(
        F.sha2(F.to_json("items"), 256).alias("basket"),
        "owners",
        F.array().cast("array<string>").alias("stem"),
        "items",
    ).where(F.size("items") > 1)
    levels = []
    while True:
        candidates = _explode_item_pairs(frontier).withColumn(
            "item_set", F.concat("stem", F.array("item_a", "item_b"))
        )
        counts = candidates.groupBy("item_set").agg(F.sum("owners").alias("owners"))
        levels.append(materialize(counts.where(F.col("owners") >= min_owners)))
        frontier = materialize(
            candidates.join(levels[-1], "item_set", "left_semi")
            .groupBy(
                "basket",
                "owners",
                F.array_append("stem", F.col("item_a")).alias("stem"),
            )
            .agg(F.sort_array(F.collect_list("item_b")).alias("items"))
            .where(F.size("items") > 1)
        )
        if frontier.isEmpty():
            return union_by_name(levels)


def _explode_item_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into all pairs in which `item_a` precedes `item_b`."""
    size = F.size("items")
    # Each chunk is a suffix of a large basket and emits only pairs starting in its first _ITEMS_PER_CHUNK items.
    starts = F.sequence(F.lit(1), size, F.lit(_ITEMS_PER_CHUNK))
    large_baskets = baskets.where(size > _ITEMS_PER_CHUNK).withColumn(
        "_start", F.explode(starts)
    )
    chunks = large_baskets.withColumn(
        "items", F.slice("items", F.col("_start"), size)
    ).drop("_start")
    combined = baskets.where(size <= _ITEMS_PER_CHUNK).union(
        chunks.repartition(shuffle_partitions(baskets.sparkSession))
    )

    exploded = combined.select(
        "*",
        F.posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias(
            "_position", "item_a"
        ),
    )
    remaining_items = F.slice("items", F.col("_position") + 2, size)
    return exploded.withColumn("item_b", F.explode(remaining_items)).drop(
        "items", "_position"
    )
