"""Data lake storage for raw downloads and the extracted members of register archives.

Files are stored as rows in Parquet tables. This avoids the small files problem with millions of
downloads, and lets loads read the lake like any other downloads table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.file_names import register_dataset
from sectorscope.ingest.feeds import Feed
from sectorscope.schemas import SOURCE_FILE
from sectorscope.scratch import materialize
from sectorscope.session import run_concurrently
from sectorscope.sources.archives import extract_member_parts
from sectorscope.sources.downloads import DOWNLOAD_ORDER, latest_downloads
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.changes import find_newer_rows, upsert

_SOURCE_COLUMNS = {"source_name": "string"}
_DOWNLOAD_KEY = ["source_name", "file_id"]
_MEMBER_COLUMNS = {"file_id": "bigint", "member_no": "int"}

# Metadata is stored separately from content, so replacing a file never rewrites other files' contents.
LAKE_FILES = TableSpec(
    "lake_files",
    _SOURCE_COLUMNS | SOURCE_FILE | {"fetched_at": "timestamp_ntz"},
    key=("source_name", "file_name"),
)
LAKE_CONTENTS = TableSpec(
    "lake_contents",
    _SOURCE_COLUMNS | {"file_id": "bigint", "content": "binary"},
    partition="source_name",
)

MEMBERS = TableSpec(
    "archive_members",
    _MEMBER_COLUMNS
    | {"member_name": "string", "size_bytes": "bigint", "sha256": "string"},
)
MEMBER_CONTENTS = TableSpec(
    "archive_member_contents", _MEMBER_COLUMNS | {"part_no": "int", "content": "binary"}
)
UNREADABLE_ARCHIVES = TableSpec(
    "unreadable_archives", SOURCE_FILE | {"problem": "string"}
)


def land_downloads(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Upsert downloads that are newer than the stored file with the same `source_name` and `file_name`.

    Content is written before metadata, so an interrupted run never leaves a dangling reference.
    """
    files_table = warehouse.table(LAKE_FILES)
    contents_table = warehouse.table(LAKE_CONTENTS)
    newer_files = find_newer_rows(
        files_table, downloads.select(*LAKE_FILES.columns), DOWNLOAD_ORDER
    )
    files_to_store = newer_files.join(contents_table.read(), _DOWNLOAD_KEY, "left_anti")
    contents_table.append(downloads.join(files_to_store, _DOWNLOAD_KEY, "left_semi"))
    upsert(files_table, newer_files)


def read_lake(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's current files and their contents as a downloads DataFrame."""
    files = warehouse.read(LAKE_FILES).join(
        warehouse.read(LAKE_CONTENTS), _DOWNLOAD_KEY
    )
    return files.where(F.col("source_name") == feed.name).drop("source_name")


def build_lake_inventory(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the size, SHA-256 and target `dataset` (if any) of every current file."""
    digests = warehouse.read(LAKE_CONTENTS).select(
        *_DOWNLOAD_KEY,
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    dataset = F.coalesce(
        *(
            F.when(
                F.col("source_name") == feed.name, feed.dataset_of(F.col("file_name"))
            )
            for feed in feeds
        )
    )
    files = warehouse.read(LAKE_FILES).join(digests, _DOWNLOAD_KEY)
    return files.select(
        "source_name",
        "file_name",
        "file_id",
        "size_bytes",
        "sha256",
        dataset.alias("dataset"),
    )


def extract_members(warehouse: Warehouse, archives: DataFrame) -> None:
    """Extract the latest register archives. Any that can't be fully read go to `UNREADABLE_ARCHIVES` instead."""
    register_archives = latest_downloads(archives).where(
        register_dataset(F.col("file_name")).isNotNull()
    )
    parts = materialize(extract_member_parts(register_archives))
    failures = materialize(
        parts.where(F.isnotnull("problem"))
        .select("file_id", "problem")
        .hint("rebalance")
    )
    valid_parts = parts.join(failures, "file_id", "left_anti")
    members = valid_parts.groupBy(*_MEMBER_COLUMNS, "member_name").agg(
        F.sum(F.octet_length("content")).alias("size_bytes"),
        F.max("sha256").alias("sha256"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(MEMBER_CONTENTS).replace(valid_parts),
        lambda: warehouse.table(MEMBERS).replace(members),
        lambda: warehouse.table(UNREADABLE_ARCHIVES).replace(
            register_archives.join(failures, "file_id")
        ),
    )
