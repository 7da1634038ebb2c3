"""Equi-joins that let adaptive query execution (AQE) split skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on keys that may be skewed in `left_df`. Null keys never match.

    Spark broadcasts `right_df` if it is small at runtime. Otherwise it splits skewed partitions
    across tasks, unless an aggregation before or after the join shares its partitioning. A redundant
    join key, the length of the first key, prevents that sharing without changing the result.
    """
    renamed, key_pairs = _rename_join_keys(right_df, keys)
    left_length, right_length = (
        F.octet_length(key.cast("string")) for key in key_pairs[0]
    )
    conditions = [left == right for left, right in key_pairs] + [
        left_length == right_length
    ]
    return left_df.join(renamed, conditions, how).drop(*map(_right_key_name, keys))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as in `groupBy`."""
    renamed, key_pairs = _rename_join_keys(right_df, keys)
    return left_df.join(
        renamed, [left.eqNullSafe(right) for left, right in key_pairs], how
    ).drop(*map(_right_key_name, keys))


def join_by_hash(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_null_safe`, for two large DataFrames with string or composite keys of matching types.

    Shuffling and sorting by a single 64-bit hash is much cheaper than by the keys, which are compared
    only when the hashes match. Downstream filters on a key are not pushed down to `right_df`.
    """
    renamed, key_pairs = _rename_join_keys(
        right_df.withColumn("_other_hash", F.xxhash64(*keys)), keys
    )
    # With a plain AND, Spark would extract each equality as another join key to sort by.
    keys_equal = F.least(
        F.lit(True), *(left.eqNullSafe(right) for left, right in key_pairs)
    )
    conditions = [F.col("_hash") == F.col("_other_hash"), keys_equal]
    joined = left_df.withColumn("_hash", F.xxhash64(*keys)).join(
        renamed, conditions, how
    )
    return joined.drop("_hash", "_other_hash", *map(_right_key_name, keys))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _right_key_name(key: str) -> str:
    return f"_other_{key}"


def _rename_join_keys(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    renamed = right_df.withColumnsRenamed({key: _right_key_name(key) for key in keys})
    return renamed, [(F.col(key), F.col(_right_key_name(key))) for key in keys]
