"""Helpers for creating, casting, combining and inspecting DataFrames."""

import functools
from collections.abc import Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sectorscope.schemas import Columns

MAX_DISTINCT_VALUES = 10_000


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the columns of `schema`, in order. A missing column raises an error."""
    return df.select(
        *(F.col(name).cast(data_type) for name, data_type in schema.items())
    )


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `allow_missing`, missing columns are filled with null."""
    return functools.reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Columns
) -> DataFrame:
    """Create a small, possibly empty DataFrame from typed literals, so reading it needs no Python worker."""

    def to_struct(values: Sequence[Any]) -> Column:
        fields = zip(values, schema.items(), strict=True)
        return F.struct(
            *(
                F.lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in fields
            )
        )

    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows or [[None] * len(schema)])))
    )
    return df if rows else df.limit(0)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as the last step before exporting to a spreadsheet or chart."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def collect_distinct_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the distinct values of a low-cardinality column. Raise `ValueError` above `MAX_DISTINCT_VALUES`."""
    values = [
        row[0]
        for row in df.select(column).distinct().limit(MAX_DISTINCT_VALUES + 1).collect()
    ]
    if len(values) > MAX_DISTINCT_VALUES:
        raise ValueError(
            f"{column} has more than {MAX_DISTINCT_VALUES} different values"
        )
    return values


def isin_null_safe(column: str, values: Collection[Any]) -> Column:
    """Like `isin`, except that a `None` among the values matches null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values
