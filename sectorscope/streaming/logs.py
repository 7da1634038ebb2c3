"""Append-only log tables for streams, so that write cost scales with batch size rather than table size.

A log stores every version of a row, and the current versions are selected on read. Periodic compaction
overwrites the log with its current rows, which bounds the number of both stale rows and folders.
"""

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.ranking import max_row_per_key
from sectorscope.warehouse import Table, TableSpec, Warehouse

COMPACT_EVERY = 50
NUM_BUCKETS = 16
BUCKET = {"bucket": "int"}


def hash_bucket(*columns: str) -> Column:
    """Return a key's hash bucket, used to partition logs so that a batch reads only the partitions for its keys."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS)).cast("int")


def compact_if_due(
    log: Table,
    batch_no: int,
    select_current: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    if (batch_no + 1) % COMPACT_EVERY == 0:
        log.replace(select_current(log.read()))


def versioned_log_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the log backing a keyed table. Each row records the batch that wrote it."""
    return dataclasses.replace(
        spec, name=f"{spec.name}_log", columns=spec.columns | {"batch_no": "bigint"}
    )


def upsert_batch(
    warehouse: Warehouse, spec: TableSpec, updates: DataFrame, batch_no: int
) -> None:
    """Upsert `updates`, which must have one row per key. Replaying a batch is a no-op."""
    log = warehouse.table(versioned_log_spec(spec))
    log.append(updates.withColumn("batch_no", F.lit(batch_no)), f"batch{batch_no}")
    compact_if_due(
        log, batch_no, lambda df: max_row_per_key(df, spec.key, ["batch_no"])
    )


def read_current_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the latest row per key from a table maintained by `upsert_batch`."""
    return max_row_per_key(
        warehouse.read(versioned_log_spec(spec)), spec.key, ["batch_no"]
    ).drop("batch_no")
