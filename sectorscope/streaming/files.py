"""Streaming ingestion of downloads into staging tables."""

import functools

from pyspark.sql import DataFrame

from sectorscope.ingest.feeds import Feed
from sectorscope.ingest.records import read_files
from sectorscope.ingest.staging import feed_tables
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.schemas import SOURCE_FILE
from sectorscope.scratch import materialize, temporary_copy
from sectorscope.session import run_concurrently
from sectorscope.sources.downloads import DOWNLOAD_ORDER
from sectorscope.streaming.logs import (
    compact_if_due,
    read_current_rows,
    upsert_batch,
    versioned_log_spec,
)
from sectorscope.streaming.runner import process_available_batches
from sectorscope.warehouse import TableSpec, Warehouse


def ingest_download_stream(
    warehouse: Warehouse, downloads: DataFrame, feed: Feed
) -> None:
    """Ingest downloads into a feed's staging, quarantine and skipped-file tables; read them with `read_ingested_rows`.

    A newer download supersedes all rows from earlier ones with the same file name, even if it is skipped.
    A late-arriving older download is never opened. Each batch only appends its own rows; superseded rows
    are filtered out on read immediately and removed from the table at the next compaction.
    The quarterly job drops the staging tables when it finishes, so the stream needs a separate warehouse.
    """
    files_spec = _current_files_spec(feed)
    log = warehouse.table(versioned_log_spec(files_spec))
    for dataset in feed.datasets:
        warehouse.table(dataset.staging)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with temporary_copy(batch, warehouse.spark) as files:
            incoming = files.select(*files_spec.columns)
            existing = (
                log.read()
                .drop("batch_no")
                .join(incoming.select("file_name").distinct(), "file_name")
            )
            latest = max_row_per_key(
                incoming.unionByName(existing), files_spec.key, DOWNLOAD_ORDER
            )
            new_versions = materialize(latest.join(existing, "file_id", "left_anti"))
            with feed_tables(
                read_files(files.join(new_versions, "file_id", "left_semi"), feed)
            ) as tables:
                label = f"batch{batch_no}"
                writes = [
                    functools.partial(warehouse.table(spec).append, rows, label)
                    for spec, rows in tables
                ]
                run_concurrently(warehouse.spark, *writes)
        # Update the file log last so that the batch becomes visible in all tables atomically.
        upsert_batch(warehouse, files_spec, new_versions, batch_no)
        for spec, _ in tables:
            compact_if_due(
                warehouse.table(spec),
                batch_no,
                functools.partial(_filter_to_current_files, warehouse, feed),
            )

    process_available_batches(warehouse, files_spec.name, downloads, process_batch)


def read_ingested_rows(warehouse: Warehouse, feed: Feed, spec: TableSpec) -> DataFrame:
    """Read a table written by `ingest_download_stream`, filtered to the latest download of each file name."""
    return _filter_to_current_files(warehouse, feed, warehouse.read(spec))


def _current_files_spec(feed: Feed) -> TableSpec:
    return TableSpec(
        f"{feed.name}_current_files",
        SOURCE_FILE | {"fetched_at": "timestamp_ntz"},
        key=("file_name",),
    )


def _filter_to_current_files(
    warehouse: Warehouse, feed: Feed, rows: DataFrame
) -> DataFrame:
    return join_skewed(
        rows,
        read_current_rows(warehouse, _current_files_spec(feed)).select("file_id"),
        ["file_id"],
        "left_semi",
    )
