"""Primary key validation and surrogate id generation, neither of which Parquet provides."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONOTONIC_ID = {"stamp": "bigint"}

# Per the Spark docs, a monotonic id holds the row position in its lower 33 bits and the partition id in the rest.
_POSITION_BITS = 33


class KeyViolation(ValueError):
    """Raised when rows to be written have a null or duplicate primary key."""


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolation`, reporting one offending value, if any key is null or duplicated."""
    violation = (
        df.groupBy(*keys).count().where(has_null(keys) | (F.col("count") > 1)).first()
    )
    if violation is not None:
        values = ", ".join(f"{name}={violation[name]!r}" for name in keys)
        raise KeyViolation(
            f"null or repeated primary key: {values} in {violation['count']} row(s)"
        )


def check_unique_ids(df: DataFrame, column: str = "id") -> list[int]:
    """Like `check_primary_key`, but optimised for dense id ranges: shuffles one bitmask per 64 ids.

    Returns the maximum id in each non-empty range of 2**33 ids.
    """
    mask = F.bit_or(F.expr(f"shiftleft(1L, int({column} & 63))"))
    blocks = df.groupBy(F.shiftright(column, 6)).agg(
        (F.bit_count(mask).eqNullSafe(F.count("*"))).alias("sound"),
        F.max(column).alias("last"),
    )
    id_ranges = (
        blocks.groupBy(F.shiftright("last", _POSITION_BITS))
        .agg(F.every("sound"), F.max("last"))
        .collect()
    )
    if not all(is_valid for _, is_valid, _ in id_ranges):
        check_primary_key(df, [column])
    return [max_id for _, _, max_id in id_ranges]


def with_monotonic_ids(df: DataFrame) -> DataFrame:
    """Add a monotonic id, `stamp`, for `assign_consecutive_ids`.

    Write or checkpoint the result so that task retries can't change the ids.
    """
    return df.withColumn("stamp", F.monotonically_increasing_id())


def assign_consecutive_ids(df: DataFrame, after: int = 0) -> tuple[DataFrame, range]:
    """Replace `stamp` with a consecutive `id` starting at `after + 1`, and return the result and its id range.

    `df` must contain every row from `with_monotonic_ids`. Uniqueness is validated in one pass. The rows
    themselves are not sorted or shuffled, and only one id per original partition is collected.
    """
    last_positions = dict(
        divmod(max_id, 2**_POSITION_BITS) for max_id in check_unique_ids(df, "stamp")
    )
    partition_sizes = (
        last_positions.get(index, -1) + 1
        for index in range(max(last_positions, default=0) + 1)
    )
    first_ids = list(itertools.accumulate(partition_sizes, initial=after + 1))
    partition = F.shiftright("stamp", _POSITION_BITS).cast("int")
    position = F.col("stamp") % 2**_POSITION_BITS
    first_id = F.get(F.from_json(F.lit(str(first_ids)), "array<bigint>"), partition)
    return df.select((first_id + position).alias("id"), "*").drop("stamp"), range(
        after + 1, first_ids[-1]
    )
