"""Exact deduplication with deterministic block IDs, using only built-in Spark expressions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID
(the `name` column). Adjacent IDs are then paired and assigned new IDs in the same way, halving each
document until one ID remains. That ID and its level identify the document's content. The approach
follows Karp, Miller and Rosenberg (1972).

IDs are assigned by comparing actual values, so they cannot collide; hashes are used only for
partitioning. The text is shuffled once, and subsequent levels shuffle only integers.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.batches import lower_ascii, text_of
from sectorscope.llm.rows import left_join_by_key, deduplicate_by_key, row_key
from sectorscope.operators.frames import union_by_name
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize
from sectorscope.session import shuffle_partitions

BLOCK_BYTES = 2048

# Salt up to _HOT_VALUES of the most frequent values across all tasks, if they occur at least _HOT_ROWS times.
_HOT_VALUES, _HOT_ROWS = 1000, 200
_BUCKETS_PER_TASK = 64


def normalised_text(text_column: str = "text") -> Column:
    """Return the comparison key: the text's UTF-8 bytes with ASCII letters lowercased."""
    return lower_ascii(text_of(text_column)).cast("binary")


def mark_exact_duplicates(
    documents: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `keep_id` (the largest ID in each duplicate group), `group_size` and `kept` (true for rows with that ID).

    Texts are compared after ASCII lowercasing, with null treated as empty. Longer texts only require
    more levels. Duplicate rows each count towards `group_size` and get the same output values. Non-null
    IDs take precedence over null IDs. Existing columns with these three names are overwritten.
    """
    key = row_key(id_column, text_column)
    return left_join_by_key(
        documents,
        key,
        _resolve_duplicates(
            _split_into_blocks(documents, key, text_column, block_bytes)
        ).drop("repeats"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one copy of each row that `mark_exact_duplicates` marks as `kept`, preserving the input columns."""
    key = row_key(id_column, text_column)
    return deduplicate_by_key(
        documents,
        key,
        _resolve_duplicates(
            _split_into_blocks(documents, key, text_column, block_bytes)
        ),
    )


def _split_into_blocks(
    documents: DataFrame, key: Column, text_column: str, block_bytes: int
) -> DataFrame:
    """Split texts into level-0 blocks, each with its `value`, its `position` and the document's `last` position."""
    texts_df = documents.select(
        key.alias("document"), normalised_text(text_column).alias("text")
    )
    last_position = F.floor(
        F.greatest(F.octet_length("text") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    exploded_df = texts_df.withColumn(
        "position", F.explode_outer(F.sequence(F.lit(0), last_position))
    )
    block = F.substring("text", F.col("position") * block_bytes + 1, block_bytes)
    return exploded_df.select(
        "document",
        "position",
        last_position.alias("last"),
        F.lit(1).alias("repeats"),
        block.alias("value"),
    )


def _resolve_duplicates(blocks_df: DataFrame) -> DataFrame:
    content_ids_df = _compute_content_ids(blocks_df)
    groups_df = content_ids_df.groupBy("name", "level").agg(
        F.max("document.id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    distinct_df = content_ids_df.groupBy("document", "name", "level").agg(
        F.sum("repeats").alias("repeats")
    )
    return join_skewed(distinct_df, groups_df, ["name", "level"]).select(
        "document",
        "repeats",
        "keep_id",
        "group_size",
        F.col("document.id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def _compute_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Reduce each document to a single ID (`name`) and the `level` at which it was assigned."""
    completed_dfs = []
    for level in itertools.count():
        block_ids_df = _assign_value_ids(blocks_df)
        completed_dfs.append(
            block_ids_df.where("last = 0").select(
                "document", "repeats", "name", F.lit(level).alias("level")
            )
        )
        remaining_df = block_ids_df.where("last > 0")
        if remaining_df.drop("name").isEmpty():
            return materialize(union_by_name(completed_dfs))
        blocks_df = _pair_adjacent_blocks(remaining_df)


def _pair_adjacent_blocks(block_ids_df: DataFrame) -> DataFrame:
    """Pair adjacent block IDs to build the next level. An unpaired trailing ID is padded with null."""
    is_left = F.col("position") % 2 == 0
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(~is_left, F.col("name")))
    parent_positions = (
        F.shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    return block_ids_df.groupBy("document", *parent_positions).agg(
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _assign_value_ids(blocks_df: DataFrame) -> DataFrame:
    """Replace `value` with an integer ID (`name`) that two blocks share if and only if their values are equal.

    Each ID encodes a bucket and the value's rank within it. Hot values are salted across multiple
    buckets and get an ID in each; these are then remapped to the smallest one.
    """
    num_partitions = shuffle_partitions(blocks_df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    hot_hashes = _find_skewed_hashes(blocks_df)
    is_hot = F.xxhash64("value").isin(hot_hashes)
    # The partition ID spreads duplicate rows across salts. A retried task gets the same rows, so salts are stable.
    salt = F.when(
        is_hot,
        F.pmod(
            F.xxhash64("document", "position") % num_partitions
            + F.spark_partition_id(),
            F.lit(num_partitions),
        ),
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    ranked_df = blocks_df.withColumn(
        "bucket", F.pmod(F.xxhash64("value", salt), F.lit(num_buckets))
    ).withColumns(
        {
            "name": F.dense_rank().over(bucket_window).cast("long") * num_buckets
            + F.col("bucket"),
            "value": F.when(
                (F.rank().over(bucket_window) == F.row_number().over(bucket_window))
                & is_hot,
                F.col("value"),
            ),
        }
    )
    if not hot_hashes:
        return materialize(ranked_df.drop("value"))

    materialized_df = materialize(ranked_df)
    canonical_id = F.min("name").over(Window.partitionBy("value"))
    id_mapping_df = materialize(
        materialized_df.where(F.col("value").isNotNull()).select(
            "name", canonical_id.alias("shared")
        )
    )
    joined_df = materialized_df.drop("value").join(id_mapping_df, "name", "left")
    return joined_df.withColumn("name", F.coalesce("shared", "name")).drop("shared")


def _find_skewed_hashes(blocks_df: DataFrame) -> list[int]:
    """Return the hashes of hot values to salt. These affect only partitioning, not the result."""
    counts_df = (
        blocks_df.groupBy(F.xxhash64("value").alias("hash"))
        .count()
        .where(F.col("count") >= _HOT_ROWS)
    )
    return [
        row.hash
        for row in counts_df.orderBy(F.desc("count"), "hash")
        .limit(_HOT_VALUES)
        .collect()
    ]
