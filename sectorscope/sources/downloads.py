"""Discovery and deduplication of downloaded files (`file_id`, `file_name`, `fetched_at` and `content`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators.ranking import max_row_per_key
from sectorscope.scratch import materialize

# Ordering used to select the latest download per file name; `file_id` breaks ties.
DOWNLOAD_ORDER = ("fetched_at", "file_id")

_TASKS_PER_CORE = 4


def discover_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the files directly in `folder` whose names match a glob pattern, as a downloads DataFrame.

    A file's modification time is used as its fetch time. The content is read only by plans
    that use it. Spark skips empty files and names that start with `_` or `.`.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    modified_at = F.to_utc_timestamp("modificationTime", F.current_timezone())
    downloads = files.select(
        *source_file_columns(),
        modified_at.cast("timestamp_ntz").alias("fetched_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )
    return coalesce_scan(downloads)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a file scan to a few partitions per core, without a shuffle.

    Spark adds an open cost of several megabytes per file when it plans a scan, so a directory of
    small files would otherwise get one task, and one output file, for every few dozen inputs.
    """
    return df.coalesce(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def source_file_columns() -> list[Column]:
    """Return the `file_id` and `file_name` columns for a row's source file. A modified file gets a new id."""
    metadata = F.col("_metadata")
    # Spark percent-encodes the name but leaves plus signs, which `url_decode` would decode as spaces.
    file_name = F.url_decode(F.replace(metadata["file_name"], F.lit("+"), F.lit("%2B")))
    file_id = F.xxhash64(
        file_name, metadata["file_modification_time"], metadata["file_size"]
    )
    return [file_id.alias("file_id"), file_name.alias("file_name")]


def superseded_downloads(downloads: DataFrame) -> DataFrame:
    """Return the `file_id` of every download superseded by a later one with the same file name.

    The result is computed from file metadata only and materialized. As long as it is small enough
    to broadcast, an anti join against it doesn't shuffle file contents.
    """
    versions = downloads.select("file_name", *DOWNLOAD_ORDER)
    latest = max_row_per_key(versions, ["file_name"], DOWNLOAD_ORDER)
    return materialize(versions.select("file_id").join(latest, "file_id", "left_anti"))


def latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download for each file name."""
    return downloads.join(superseded_downloads(downloads), "file_id", "left_anti")
