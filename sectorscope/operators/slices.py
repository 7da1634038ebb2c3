"""Row numbers, running totals, ranks and percentiles for groups that are too large for one task.

A standard window sends each group to a single task. These operators instead range-partition the rows
into slices of roughly equal size, so a skewed group spans many slices. Each slice is processed
independently, then offset by the totals of the preceding slices (one row per group and slice).

Range boundaries are sampled, so partitioned rows are checkpointed before they are read twice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sectorscope.functions.amounts import sum_where
from sectorscope.operators.joins import join_null_safe
from sectorscope.operators.ranking import Order
from sectorscope.scratch import checkpoint, materialize
from sectorscope.session import shuffle_partitions


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, and the group size as `group_rows`."""
    ordered = _range_partition(df, group_by, order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = checkpoint(ordered.withColumn("_stamp", F.monotonically_increasing_id()))
    sizes = indexed.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("rows"), F.min("_stamp").alias("first_stamp")
    )
    offsets = sizes.select(
        *group_by,
        "_slice",
        (_sum_preceding_slices("rows", group_by) + 1 - F.col("first_stamp")).alias(
            "_shift"
        ),
        _sum_all_slices("rows", group_by).alias("group_rows"),
    )
    joined = _join_slice_stats(indexed, offsets, group_by)
    return joined.select(
        *df.columns,
        (F.col("_stamp") + F.col("_shift")).alias(output_column),
        "group_rows",
    )


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum through the current row, and `group_<column>`, the group total.

    `order_by` must be unique within each group.
    """
    partitioned = checkpoint(_range_partition(df, group_by, order_by))
    totals = partitioned.groupBy(*group_by, "_slice").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = totals.select(
        *group_by,
        "_slice",
        *(
            _sum_preceding_slices(name, group_by).alias(f"_before_{name}")
            for name in columns
        ),
        *(_sum_all_slices(name, group_by).alias(f"group_{name}") for name in columns),
    )
    window = _within_slice_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = _repartition_by_slice(partitioned).withColumns(
        {f"_own_{name}": F.sum(name).over(window) for name in columns}
    )
    return _join_slice_stats(summed, offsets, group_by).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.col(f"_own_{name}")).alias(f"running_{name}")
            for name in columns
        ),
        *(f"group_{name}" for name in columns),
    )


def with_neighbours(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    column: str,
    radius: int,
    num_slices: int | None = None,
) -> DataFrame:
    """Add `neighbours`: the `column` values of the current row and up to `radius` rows on each side in sort order.

    Intended for approximate search, since the window does not cross slice boundaries.
    If `num_slices` is omitted, the slice count is at most the session's number of shuffle partitions.
    """
    window = _within_slice_window(group_by, order_by).rowsBetween(-radius, radius)
    partitioned = _repartition_by_slice(
        _range_partition(df, group_by, order_by, num_slices), num_slices
    )
    return partitioned.select(
        *df.columns, F.collect_list(column).over(window).alias("neighbours")
    )


def rank_amounts(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Rank each group's rows by descending amount, giving ties the same rank.

    Adds `rank_no`, `running_amount` (the sum of all amounts >= the current one) and `group_amount`.
    Ties can span many slices, so a slice's `top` amount takes its rank from the slice where the tie
    begins, and its `bottom` amount takes its running total from the slice where the tie ends.
    """
    amount = F.col(column)
    descending = [F.desc("_size"), amount.desc()]
    keyed = df.withColumns({"_size": sort_key(amount), "_tie": F.hash(*df.columns)})
    window = _within_slice_window(group_by, descending)
    ranked = checkpoint(
        _repartition_by_slice(
            _range_partition(keyed, group_by, [*descending, "_tie"])
        ).select(
            *df.columns,
            "_slice",
            F.rank().over(window).alias("_rank"),
            F.sum(amount).over(window).alias("_sum"),
        )
    )
    slice_stats = ranked.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("rows"),
        F.sum(amount).alias("total"),
        F.max(amount).alias("top"),
        F.min(amount).alias("bottom"),
        sum_where(F.col("_rank") == 1, column).alias("top_total"),
        F.max("_rank").alias("bottom_rank"),
    )
    boundaries = _resolve_boundary_ties(slice_stats, group_by).select(
        *group_by, "_slice", F.struct("*").alias("_ends")
    )
    boundary = F.col("_ends")
    tie_rank = F.when(F.col("_rank") == 1, boundary["top_rank"])
    tie_running_total = F.when(
        F.col("_rank") == boundary["bottom_rank"], boundary["bottom_running"]
    )
    return _join_slice_stats(ranked, boundaries, group_by).select(
        *df.columns,
        F.coalesce(tie_rank, boundary["rows_before"] + F.col("_rank")).alias("rank_no"),
        F.coalesce(tie_running_total, boundary["total_before"] + F.col("_sum")).alias(
            "running_amount"
        ),
        boundary["group_amount"].alias("group_amount"),
    )


def number_by_amount(
    df: DataFrame, group_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Select the group and amount columns and apply `number_rows` by ascending amount. Ties are ordered arbitrarily."""
    keyed = df.select(
        *group_by,
        column,
        sort_key(F.col(column)).alias("_size"),
        F.hash(*df.columns).alias("_tie"),
    )
    return number_rows(keyed, group_by, ["_size", column, "_tie"], output_column).drop(
        "_size", "_tie"
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `group_rows`, `group_amount` and one interpolated percentile per named quantile."""

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("place") == position + 1, F.col(column).cast("double"))
        )

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("group_rows") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    numbered = number_by_amount(df.dropna(subset=[column]), group_by, column, "place")
    return numbered.groupBy(*group_by, "group_rows").agg(
        F.sum(column).alias("group_amount"),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def sort_key(amount: Column) -> Column:
    """Cast the amount to double as a leading sort key, since high-precision decimals are slow to compare."""
    return amount.cast("double")


def _range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    num_slices: int | None = None,
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(num_slices, *group_by, *order_by)
        if num_slices
        else df.repartitionByRange(*group_by, *order_by)
    )
    return partitioned.withColumn("_slice", F.spark_partition_id())


def _repartition_by_slice(df: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hash partitioning would give some tasks several slices."""
    return df.repartitionById(
        num_slices or shuffle_partitions(df.sparkSession), "_slice"
    )


def _within_slice_window(group_by: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*group_by, "_slice").orderBy(*order_by)


def _across_slices_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy("_slice")


def _sum_preceding_slices(column: str, group_by: Sequence[str]) -> Column:
    return F.zeroifnull(
        F.sum(column).over(
            _across_slices_window(group_by).rowsBetween(Window.unboundedPreceding, -1)
        )
    )


def _sum_all_slices(column: str, group_by: Sequence[str]) -> Column:
    return F.sum(column).over(
        _across_slices_window(group_by).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )


def _resolve_boundary_ties(
    slice_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add each slice's offsets, plus `top_rank` or `bottom_running` where a tie crosses that slice boundary."""
    with_offsets = slice_stats.withColumns(
        {
            "rows_before": _sum_preceding_slices("rows", group_by),
            "total_before": _sum_preceding_slices("total", group_by),
            "group_amount": _sum_all_slices("total", group_by),
        }
    )
    bottom_window, top_window = (
        Window.partitionBy(*group_by, boundary) for boundary in ("bottom", "top")
    )
    with_ties = with_offsets.withColumns(
        {
            "tie_rank": F.min(F.col("rows_before") + F.col("bottom_rank")).over(
                bottom_window
            ),
            "tie_running": F.max_by(
                F.col("total_before") + F.col("top_total"), "_slice"
            ).over(top_window),
        }
    )
    window = _across_slices_window(group_by)
    return with_ties.withColumns(
        {
            "top_rank": F.when(
                F.lag("bottom").over(window) == F.col("top"),
                F.lag("tie_rank").over(window),
            ),
            "bottom_running": F.when(
                F.lead("top").over(window) == F.col("bottom"),
                F.lead("tie_running").over(window),
            ),
        }
    )


def _join_slice_stats(
    df: DataFrame, slice_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    # Materialized stats have a known size, so Spark broadcasts them if small and uses a shuffle join otherwise.
    return join_null_safe(df, materialize(slice_stats), [*group_by, "_slice"])
