"""Insert, delete and merge operations for Parquet tables. Each is a single atomic, idempotent write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import collect_distinct_values
from sectorscope.operators.joins import join_null_safe
from sectorscope.operators.keys import check_primary_key
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.scratch import checkpoint, materialize
from sectorscope.warehouse.table import Table


def find_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    return df.join(table.read(), list(table.spec.key), "left_anti")


def insert_if_absent(table: Table, df: DataFrame) -> None:
    """Insert the rows whose key is not yet in the table, or raise `KeyViolation`. Existing rows are never updated."""
    new_rows = checkpoint(find_new_rows(table, df))
    check_primary_key(new_rows, table.spec.key)
    table.append(new_rows)


def replace_matching(
    table: Table, delete_keys: DataFrame, replacements: DataFrame
) -> None:
    """Delete the rows that match `delete_keys` on all of its columns, and insert `replacements`.

    Only the affected partitions are rewritten. Both DataFrames are read twice, so materialize or
    checkpoint them first.
    """
    if not table.has_files():
        table.append(replacements)
        return
    existing = table.read()
    partition_column = table.spec.partition
    retained = join_null_safe(existing, delete_keys, delete_keys.columns, "left_anti")
    merged = retained.unionByName(replacements.select(*table.spec.columns))
    if partition_column is None:
        table.replace(merged)
        return
    if partition_column not in delete_keys.columns:
        delete_keys = join_null_safe(
            existing, delete_keys, delete_keys.columns, "left_semi"
        )
    affected_partitions = collect_distinct_values(
        delete_keys.select(partition_column).union(
            replacements.select(partition_column)
        ),
        partition_column,
    )
    table.replace_partitions(merged, affected_partitions)


def delete_matching(table: Table, delete_keys: DataFrame) -> None:
    """Delete the rows that match `delete_keys` on all of its columns."""
    replace_matching(table, delete_keys, table.read().limit(0))


def upsert(table: Table, updates: DataFrame) -> None:
    """Insert `updates`, which must have one row per key, replacing any existing rows with the same key."""
    replace_matching(table, updates.select(*table.spec.key), updates)


def find_newer_rows(table: Table, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order_by`, if the key is new or the row is newer than the stored one.

    The `replaces` column flags the latter case. The result is materialized, so later writes don't affect it.
    """
    key = table.spec.key
    existing = table.read().select(*key, F.struct(*order_by).alias("_stored"))
    joined = join_null_safe(max_row_per_key(df, key, order_by), existing, key, "left")
    newer = joined.where(F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored")))
    return materialize(
        newer.select(*df.columns, F.isnotnull("_stored").alias("replaces"))
    )
