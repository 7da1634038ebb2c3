"""Range-partition records into size-balanced shards using sampled splitters and only built-in expressions.

Records are sorted by a key and then by a tie-breaker. Quantiles of a size-weighted sample provide
the range boundaries (splitters), and the size of each range is then computed exactly. A range is
oversized if it is too large for one task, or if it spans a shard boundary and exceeds the
tolerance. Oversized ranges are resampled and split until none remain. Consecutive ranges are then
grouped into shards.

Planning reads only keys and sizes, and collects a few dozen splitters per shard or task. The full
records are shuffled once. Only if many records share both key and tie-breaker are they first
materialized with a unique row id, which lets splitters separate them.
"""

import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sectorscope.llm.rows import (
    collection_literal,
    deterministic_uniform,
    unused_column_name,
)
from sectorscope.scratch import materialize
from sectorscope.session import shuffle_partitions

# Sort markers: a record sorts at its key and tie-breaker; a splitter sorts just before or after one of them.
_BEFORE, _AT, _AFTER = 0, 1, 2
_SAMPLES_PER_PART = 32
_RANGES_PER_TASK = 2
_BOUNDARY_PARTS = 16
# Ranges that need more parts are split over several passes, which bounds the sample that a task sorts.
_MAX_PARTS = 1024


class _Range(NamedTuple):
    number: int
    start: int
    size: int
    rows: int
    one_key: bool
    indivisible: bool


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    tie_breaker: Column,
    size: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the consecutive index within the shard ordered by `key` and `tie_breaker`.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean or the size of
    the largest record, whichever is greater. Records with the same key are co-located unless their
    total size exceeds that tolerance. They may then be split by `tie_breaker`, spreading a hot key across tasks.

    Null keys and tie-breakers sort first. Sizes that are null or below 1 count as 1. Duplicate rows
    get consecutive slots, and are split like any other hot key if they exceed the tolerance. Very
    small inputs may leave some shards empty. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    num_tasks = shuffle_partitions(df.sparkSession)
    position = _range_bound(key, _AT, tie_breaker, _AT)
    sizes_df = materialize(
        df.select(position.alias("position"), F.greatest(size, F.lit(1)).alias("size"))
    )
    splitters, ranges = _plan_ranges(sizes_df, num_shards, num_tasks, tolerance)
    if _has_heavy_duplicates(ranges, num_shards, tolerance):
        row_id_col = unused_column_name(df)
        indexed_df = materialize(
            df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        return assign_shards(
            indexed_df,
            num_shards,
            key,
            F.struct(tie_breaker.alias("tie"), row_id_col),
            size,
            tolerance,
        ).drop(row_id_col)

    assignment_col = unused_column_name(df)
    assignments = collection_literal(
        _assign_ranges(ranges, num_shards, num_tasks),
        "array<struct<task:int,shard:int,first_slot:bigint>>",
    )
    assigned_df = df.withColumn(
        assignment_col,
        F.get(assignments, splitters.range_of(position)).withField(
            "position", position
        ),
    )
    task_col = unused_column_name(assigned_df)
    task_window = Window.partitionBy(task_col).orderBy(
        F.col(assignment_col)["position"]
    )
    return (
        assigned_df.withColumn(task_col, F.col(assignment_col)["task"])
        .repartitionById(num_tasks, task_col)
        .withColumns(
            {
                "shard": F.col(assignment_col)["shard"],
                "slot": F.col(assignment_col)["first_slot"]
                + F.row_number().over(task_window)
                - 1,
            }
        )
        .drop(assignment_col, task_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, with one `shard=<n>` partition per shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


class _Splitters:
    """Range boundaries, stored as JSON so that keys of any type are only ever compared by Spark."""

    def __init__(self, sizes_df: DataFrame):
        self._type = ArrayType(sizes_df.schema["position"].dataType)
        self.as_json: set[str] = set()

    def range_of(self, position: Column) -> Column:
        """Return the range index of `position` (the number of preceding splitters) using binary search."""
        boundaries = F.sort_array(
            F.from_json(F.lit(f"[{','.join(sorted(self.as_json))}]"), self._type)
        )
        strides = collection_literal(
            [2**power for power in range(len(self.as_json).bit_length())][::-1],
            "array<int>",
        )

        def advance(acc: Column, stride: Column) -> Column:
            next_index = acc["passed"] + stride
            should_advance = F.get(boundaries, next_index - 1) < acc["position"]
            return F.when(
                should_advance, acc.withField("passed", next_index)
            ).otherwise(acc)

        initial = F.struct(position.alias("position"), F.lit(0).alias("passed"))
        return F.aggregate(strides, initial, advance, lambda acc: acc["passed"])


def _plan_ranges(
    sizes_df: DataFrame, num_shards: int, num_tasks: int, tolerance: float
) -> tuple[_Splitters, list[_Range]]:
    splitters = _Splitters(sizes_df)
    for attempt in itertools.count():
        bucketed_df = sizes_df.withColumn(
            "range", splitters.range_of(F.col("position"))
        )
        ranges = _collect_range_stats(bucketed_df)
        total_size = sum(stats.size for stats in ranges)
        part_counts = {
            stats: _parts_needed(stats, total_size, num_shards, num_tasks, tolerance)
            for stats in ranges
        }
        oversized = {stats: count for stats, count in part_counts.items() if count > 1}
        if not oversized:
            return splitters, ranges
        splitters.as_json.update(_sample_splitters(bucketed_df, oversized, attempt))


def _has_heavy_duplicates(
    ranges: list[_Range], num_shards: int, tolerance: float
) -> bool:
    """Return whether the total size of records sharing a key and tie-breaker exceeds the tolerance."""
    limit = tolerance * sum(stats.size for stats in ranges) / num_shards
    return any(
        stats.indivisible and stats.rows > 1 and stats.size > limit for stats in ranges
    )


def _collect_range_stats(bucketed_df: DataFrame) -> list[_Range]:
    min_pos = F.min("position")
    max_pos = F.max("position")
    stats_df = bucketed_df.groupBy("range").agg(
        F.sum("size").cast("long"),
        F.count("*"),
        min_pos["key"].eqNullSafe(max_pos["key"]),
        min_pos == max_pos,
    )
    rows = sorted(stats_df.collect())
    starts = itertools.accumulate((row[1] for row in rows), initial=0)
    return [_Range(row[0], start, *row[1:]) for row, start in zip(rows, starts)]


def _parts_needed(
    stats: _Range, total_size: int, num_shards: int, num_tasks: int, tolerance: float
) -> int:
    task_limit = total_size / max(num_shards, num_tasks * _RANGES_PER_TASK)
    within_tolerance = stats.size <= tolerance * total_size / num_shards
    if stats.indivisible or (within_tolerance and stats.one_key):
        return 1
    if stats.size > task_limit:
        return min(math.ceil(2 * stats.size / task_limit), _MAX_PARTS)
    first_shard, last_shard = (
        offset * num_shards // total_size
        for offset in (stats.start, stats.start + stats.size - 1)
    )
    return 1 if within_tolerance or first_shard == last_shard else _BOUNDARY_PARTS


def _sample_splitters(
    bucketed_df: DataFrame, oversized: dict[_Range, int], seed: int
) -> list[str]:
    """Take a size-weighted sample of each oversized range and return splitters on both sides of each quantile.

    The splitters enclose all records with the quantile's key, unless it is the only key in the range.
    A hot key is therefore first isolated in its own range, and split only if that range is also oversized.
    """
    sample_specs: list[dict | None] = [None] * (
        max(stats.number for stats in oversized) + 1
    )
    for stats, parts in oversized.items():
        sample_specs[stats.number] = {
            "parts": parts,
            "rate": parts * _SAMPLES_PER_PART / stats.size,
            "one_key": stats.one_key,
        }
    spec = F.get(
        collection_literal(
            sample_specs, "array<struct<parts:int,rate:double,one_key:boolean>>"
        ),
        F.col("range"),
    )
    probability = F.col("size") * F.col("request.rate")
    sampled_df = bucketed_df.withColumn("request", spec).where(
        deterministic_uniform("position", F.lit(seed)) < probability
    )
    weighted_df = sampled_df.groupBy("range", "request", "position").agg(
        F.sum(F.greatest(probability, F.lit(1))).alias("weight")
    )

    range_window = Window.partitionBy("range")
    running_weight = F.sum("weight").over(range_window.orderBy("position"))
    part_weight = F.sum("weight").over(range_window) / F.col("request.parts")
    is_quantile = F.floor(running_weight / part_weight) > F.floor(
        (running_weight - F.col("weight")) / part_weight
    )
    quantiles_df = weighted_df.withColumn("is_quantile", is_quantile).where(
        "is_quantile"
    )

    def build_splitter(side: int) -> Column:
        key = F.col("position.key")
        tie_breaker = F.col("position.tie")
        return F.when(
            F.col("request.one_key"), _range_bound(key, _AT, tie_breaker, side)
        ).otherwise(_range_bound(key, side, F.lit(None), side))

    splitters_df = quantiles_df.select(
        F.explode(
            F.array(
                F.to_json(build_splitter(_BEFORE)), F.to_json(build_splitter(_AFTER))
            )
        )
    )
    return [row[0] for row in splitters_df.collect()]


def _range_bound(
    key: Column, key_side: int, tie_breaker: Column, tie_side: int
) -> Column:
    return F.struct(
        key.alias("key"),
        F.lit(key_side).alias("key_side"),
        tie_breaker.alias("tie"),
        F.lit(tie_side).alias("tie_side"),
    )


def _assign_ranges(
    ranges: list[_Range], num_shards: int, num_tasks: int
) -> list[dict | None]:
    """Assign each range to the shard and task that contain its midpoint.

    The result is indexed by range number. `first_slot` is the offset from a row's index in its task to its slot.
    """
    total_size = sum(stats.size for stats in ranges)
    assignments: list[dict | None] = [None] * (ranges[-1].number + 1 if ranges else 0)
    shard_rows = [0] * num_shards
    task_rows = [0] * num_tasks
    for stats in ranges:
        shard, task = (
            (2 * stats.start + stats.size) * count // (2 * total_size)
            for count in (num_shards, num_tasks)
        )
        assignments[stats.number] = {
            "task": task,
            "shard": shard,
            "first_slot": shard_rows[shard] - task_rows[task],
        }
        shard_rows[shard] += stats.rows
        task_rows[task] += stats.rows
    return assignments
