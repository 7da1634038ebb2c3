"""Parse a feed's files into typed records and assign each file a load status.

A structural error skips the whole file. A value that can't be parsed as its type quarantines
only its record.
"""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.amounts import is_missing
from sectorscope.ingest.feeds import Dataset, Feed, Field
from sectorscope.scratch import materialize
from sectorscope.sources.csv_folders import read_folder_blocks
from sectorscope.sources.delimited import (
    read_headers,
    read_record_blocks,
    split_records,
)
from sectorscope.sources.downloads import discover_files, superseded_downloads

# File content errors in priority order. A file with several is reported under the first.
CONTENT_PROBLEMS = ("unreadable", "no_members", "missing_column", "malformed")


class ReadPlan(NamedTuple):
    """A feed's files and the lazy plan that reads them.

    Files that won't be opened have the reason in `status`. Any record may report a file-level error in `problem`.
    """

    feed: Feed
    files: DataFrame
    records: DataFrame


class ValidatedRecords(NamedTuple):
    """Records from loadable files, plus the skipped files with the reason in `status`."""

    records: DataFrame
    skipped: DataFrame

    def offered(self, dataset: Dataset) -> DataFrame:
        """Return all of the dataset's records. `faults` is null unless a value failed to parse."""
        return self.records.where(F.col("dataset") == dataset.name)

    def sound(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's valid records, ready for staging."""
        return (
            self.offered(dataset)
            .where(F.isnull("faulty_record"))
            .select(*dataset.staging.columns)
        )

    def quarantined(self) -> DataFrame:
        """Return one row per unparseable value, with its location and the raw text of its record."""
        invalid_records = self.records.where(F.isnotnull("faulty_record"))
        return invalid_records.select(
            "dataset",
            "file_id",
            "file_name",
            "record_no",
            F.inline("faults"),
            "faulty_record",
        )


def read_downloads(downloads: DataFrame, feed: Feed) -> ReadPlan:
    """Read the latest download of each file name that matches the feed."""
    superseded = superseded_downloads(downloads).withColumn("fate", F.lit("superseded"))
    files = _classify_files(downloads, feed).join(superseded, "file_id", "left")
    plan = read_files(downloads.join(superseded, "file_id", "left_anti"), feed)
    return plan._replace(
        files=files.withColumn("status", F.coalesce("fate", "status")).drop("fate")
    )


def read_files(files: DataFrame, feed: Feed) -> ReadPlan:
    """Read every download whose file name matches the feed, including superseded ones."""
    blocks = read_record_blocks(
        files.where(_file_name_error(feed).isNull()), feed.opener, feed.encoding
    )
    return ReadPlan(
        feed,
        _classify_files(files, feed),
        _parse_records(split_records(_classify_rows(blocks, feed), feed.headers), feed),
    )


def read_csv_folder(spark: SparkSession, folder: str, feed: Feed) -> ReadPlan:
    """Read the feed's plain CSV files from a folder. Unlike downloads, these files may exceed 2 GB."""
    blocks = read_folder_blocks(
        spark, folder, "*.csv", _file_name_error(feed).isNull(), feed.encoding
    )
    records = _parse_records(
        split_records(_classify_rows(blocks, feed), feed.headers), feed
    )
    return ReadPlan(
        feed, _classify_files(discover_files(spark, folder, "*.csv"), feed), records
    )


def validate_records(plan: ReadPlan) -> ValidatedRecords:
    """Materialize the records once for all of a load's output tables, and split off the skipped files."""
    return validate_stored_records(plan._replace(records=materialize(plan.records)))


def validate_stored_records(plan: ReadPlan) -> ValidatedRecords:
    """Like `validate_records`, for a plan whose records the caller has already materialized."""
    records = plan.records
    file_statuses = audit_files(
        plan._replace(records=records.where(F.isnotnull("problem")))
    )
    skipped_files = materialize(
        file_statuses.where(F.col("status") != "loaded").select(plan.files.columns)
    )
    loadable_records = records.where(F.col("is_record")).join(
        skipped_files, "file_id", "left_anti"
    )
    return ValidatedRecords(
        loadable_records.withColumn("faults", _parse_errors(plan.feed)).drop("raw"),
        skipped_files,
    )


def find_unparseable_values(plan: ReadPlan) -> DataFrame:
    """Return the values a load would quarantine, without materializing the valid records."""
    error_records = plan.records.where(
        F.coalesce("problem", "faulty_record").isNotNull()
    )
    return validate_records(plan._replace(records=error_records)).quarantined()


def audit_files(plan: ReadPlan) -> DataFrame:
    """Return each file's `dataset` and `status`, with record counts for the loadable files.

    The status is 'superseded' (a later download exists), 'ignored' or 'bad_name' (based on the file name),
    one of `CONTENT_PROBLEMS`, or 'loaded'. `damaged_records` counts records with decoding errors.
    """
    file_stats = plan.records.groupBy("file_id").agg(
        F.min_by(
            "problem", F.array_position(F.lit(list(CONTENT_PROBLEMS)), F.col("problem"))
        ).alias("problem"),
        F.count_if("is_record").alias("record_count"),
        F.count_if("damaged").alias("damaged_records"),
    )
    files = plan.files.join(file_stats, "file_id", "left")
    with_status = files.withColumn(
        "status", F.coalesce("status", "problem", F.lit("loaded"))
    ).drop("problem")
    is_loaded = F.col("status") == "loaded"
    return with_status.withColumns(
        {
            name: F.when(is_loaded, F.col(name))
            for name in ("record_count", "damaged_records")
        }
    )


def summarise_header_layouts(downloads: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each distinct header layout with its first and last seen dates and missing required columns."""
    headers = read_headers(downloads).select(
        "file_id", F.array_join("header", "|").alias("layout")
    )
    layouts = (
        headers.join(downloads.select("file_id", "fetched_at"), "file_id")
        .groupBy("layout")
        .agg(
            F.count("*").alias("file_count"),
            F.min("fetched_at").cast("date").alias("first_seen"),
            F.max("fetched_at").cast("date").alias("last_seen"),
        )
    )
    return layouts.withColumn(
        "missing_columns",
        F.array_join(_missing_columns(F.split("layout", r"\|"), dataset), ","),
    )


def _classify_files(files: DataFrame, feed: Feed) -> DataFrame:
    dataset = feed.dataset_of(F.col("file_name"))
    return files.select(
        "file_id",
        "file_name",
        dataset.alias("dataset"),
        _file_name_error(feed).alias("status"),
    )


def _file_name_error(feed: Feed) -> Column:
    """Return the reason to skip a file based on its name, or null if the name is valid."""
    file_name = F.col("file_name")
    error = F.when(feed.dataset_of(file_name).isNull(), "ignored")
    for value in feed.name_columns(file_name).values():
        error = error.when(value.isNull(), "bad_name")
    return error


def _missing_columns(header: Column, dataset: Dataset) -> Column:
    return F.array_except(F.lit([field.header for field in dataset.fields]), header)


def _classify_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Add columns derived from the file name, and set `problem` if the header lacks required columns."""
    file_name = F.col("file_name")
    error = F.when(F.col("problem") != "malformed", F.col("problem"))
    for dataset in feed.datasets:
        has_missing_columns = F.size(_missing_columns(F.col("header"), dataset)) > 0
        error = error.when(
            (F.col("dataset") == dataset.name) & has_missing_columns, "missing_column"
        )
    classified = df.withColumns(
        {"dataset": feed.dataset_of(file_name)} | feed.name_columns(file_name)
    )
    return classified.withColumn("problem", error.otherwise(F.col("problem")))


def _parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the `raw` struct into staging columns. Raw text is kept only for records that fail to parse.

    This runs on every record, so error details are built later: including them here would make
    the generated method too large for the JVM to compile.
    """
    raw = F.col("raw")
    parsed_columns = {
        field.column: (
            field.parse(field.clean(raw[field.header]))
            if field.parse
            else raw[field.header]
        )
        for field in feed.fields
    }
    has_parse_error = functools.reduce(
        operator.or_, _parse_failure_flags(feed).values()
    )
    validation_columns = {
        "problem": F.coalesce("problem", F.when(F.col("too_wide"), "malformed")),
        "is_record": F.isnotnull("record"),
        "damaged": F.col("record").contains("\N{REPLACEMENT CHARACTER}"),
        "raw": F.when(has_parse_error, raw),
        "faulty_record": F.when(has_parse_error, F.col("record")),
    }
    return (
        records.withColumns(parsed_columns)
        .withColumns(validation_columns)
        .drop("record", "too_wide")
    )


def _parse_failure_flags(feed: Feed) -> dict[str, Column]:
    """Map each parsed field's header to a flag that is true when it has text in `raw` but parsed to null."""

    def failed_to_parse(dataset: Dataset, field: Field) -> Column:
        has_text = ~is_missing(field.clean(F.col("raw")[field.header]))
        return (F.col("dataset") == dataset.name) & F.isnull(field.column) & has_text

    return {
        field.header: failed_to_parse(dataset, field)
        for dataset in feed.datasets
        for field in dataset.fields
        if field.parse
    }


def _parse_errors(feed: Feed) -> Column:
    """Return an array of the record's unparseable fields, or null if there are none."""
    errors = [
        F.when(
            has_failed,
            F.struct(
                F.lit(header).alias("column_name"),
                F.col("raw")[header].alias("raw_value"),
            ),
        )
        for header, has_failed in _parse_failure_flags(feed).items()
    ]
    return F.when(F.isnotnull("faulty_record"), F.array_compact(F.array(*errors)))
