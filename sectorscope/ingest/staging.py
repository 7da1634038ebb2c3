"""Load a feed into its staging tables, tracking skipped files and quarantined records."""

import contextlib
import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.ingest.feeds import Feed
from sectorscope.ingest.records import ReadPlan, validate_stored_records
from sectorscope.operators.frames import union_by_name
from sectorscope.schemas import SOURCE_FILE
from sectorscope.scratch import temporary_copy
from sectorscope.session import run_concurrently
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.layout import STAGED


def skipped_files_spec(feed: Feed) -> TableSpec:
    """Return the table spec for the feed's skipped downloads, with the reason in `status`."""
    return TableSpec(
        f"{feed.name}_skipped_files",
        SOURCE_FILE | {"dataset": "string", "status": "string"},
    )


def quarantine_spec(feed: Feed) -> TableSpec:
    """Return the table spec for the feed's unparseable values, each with its quarantined record."""
    location_columns = (
        {"dataset": "string"}
        | SOURCE_FILE
        | {"record_no": "bigint", "column_name": "string"}
    )
    return TableSpec(
        f"{feed.name}_quarantine",
        location_columns | {"raw_value": "string", "faulty_record": "string"},
    )


def stage_files(warehouse: Warehouse, reading: ReadPlan) -> None:
    """Overwrite a feed's staging, quarantine and skipped-file tables.

    A full refresh keeps loads idempotent. Appending would double every tax total on a rerun,
    and no downstream step could detect it.
    """
    with feed_tables(reading) as tables:
        writes = [
            functools.partial(warehouse.table(spec).replace, df, STAGED)
            for spec, df in tables
        ]
        run_concurrently(warehouse.spark, *writes)


@contextlib.contextmanager
def feed_tables(reading: ReadPlan) -> Iterator[list[tuple[TableSpec, DataFrame]]]:
    """Yield the output tables as (spec, DataFrame) pairs, backed by a temporary copy that is deleted on exit."""
    with temporary_copy(
        reading.records, reading.records.sparkSession
    ) as stored_records:
        feed = reading.feed
        records = validate_stored_records(reading._replace(records=stored_records))
        yield [
            *((dataset.staging, records.sound(dataset)) for dataset in feed.datasets),
            (quarantine_spec(feed), records.quarantined()),
            (skipped_files_spec(feed), records.skipped),
        ]


def read_staged_records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Union the feed's staging tables, adding a `dataset` column to identify each row's source."""
    tables = (
        warehouse.read(dataset.staging).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in feed.datasets
    )
    return union_by_name(tables, allow_missing=True)
