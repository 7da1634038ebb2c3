"""Helpers for attaching operator results to an input DataFrame with an arbitrary schema."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, fields: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting existing columns of the same name."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a document key from its `id` and a text hash, which distinguishes rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def left_join_by_key(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` to `df` on `key`. The first column of `results_df` is its join key and must be unique.

    The key is computed before the join, so text used only to derive the key is not shuffled.
    """
    keyed_df = df.withColumn(key_col := unused_column_name(df), key)
    result_col = unused_column_name(keyed_df)
    right_key, *fields = results_df.columns
    joined_df = keyed_df.join(
        results_df.select(F.struct("*").alias(result_col)),
        F.col(key_col) == F.col(result_col)[right_key],
        "left",
    )
    return joined_df.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(key_col, result_col)


def deduplicate_by_key(df: DataFrame, key: Column, labels_df: DataFrame) -> DataFrame:
    """Return one row for each `key` marked as `kept`.

    `labels_df` has one row per key, with columns `document` (the key), `kept` and `repeats` (its row count).
    Retained unique rows only go through an anti-join. Duplicate rows are reduced map-side before the
    shuffle, so even a heavily duplicated row is never concentrated in a single task.
    """
    keyed_df = df.withColumn(key_col := unused_column_name(df), key)
    duplicates_df = materialize(
        labels_df.where(~F.col("kept") | (F.col("repeats") > 1)).select(
            "document", "kept"
        )
    )
    join_key = F.col("document").alias(key_col)
    repeated_df = duplicates_df.where("kept")
    deduped_df = join_skewed(
        keyed_df, duplicates_df.select(join_key), [key_col], "left_anti"
    )
    if not repeated_df.isEmpty():
        deduped_df = deduped_df.union(
            join_skewed(
                keyed_df, repeated_df.select(join_key), [key_col], "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string instead of one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash `values` to a pseudorandom number in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)
