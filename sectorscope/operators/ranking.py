"""Select the top rows per group, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.session import shuffle_partitions

Order = Sequence[Column | str]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key; nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    return _select_row_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `max_row_per_key`, but return the row with the smallest `order_by` values."""
    return _select_row_per_key(df, keys, order_by, F.min)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1. Each task shuffles only its local top `k`.

    Spark does this automatically up to its window group limit threshold. For larger `k`, each group
    is salted and reduced per salt bucket first.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.hash(*df.columns), F.lit(shuffle_partitions(spark)))
        salted_row_number = F.row_number().over(
            Window.partitionBy(*group_by, salt).orderBy(*order_by)
        )
        df = df.withColumn(rank_column, salted_row_number).where(
            F.col(rank_column) <= k
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)


def previous_year_value(
    column: str, group_by: Sequence[str], year_column: str = "report_year"
) -> Column:
    """Return the previous calendar year's value, or null. Assumes at most one row per group and year."""
    window = Window.partitionBy(*group_by).orderBy(year_column)
    return F.when(
        F.lag(year_column).over(window) == F.col(year_column) - 1,
        F.lag(column).over(window),
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return aggregated.select(*keys, "_winner.*").select(*df.columns)
