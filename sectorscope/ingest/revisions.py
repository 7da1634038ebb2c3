"""Detect changes in files that the tax board republishes under the same name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.amounts import sum_where
from sectorscope.ingest.feeds import TAX, TAX_FEED
from sectorscope.ingest.records import read_files, validate_records
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.slices import number_rows
from sectorscope.scratch import materialize
from sectorscope.sources.downloads import DOWNLOAD_ORDER


def find_tax_revisions(downloads: DataFrame) -> DataFrame:
    """Compare each loadable download with the previous loadable version of the same file, by company.

    Loads keep only the latest download, so this surfaces silent corrections and dropped records.
    Records without a registry code are grouped as one company; quarantined records are excluded.
    """
    republished = materialize(
        downloads.groupBy("file_name").count().where(F.col("count") > 1)
    )
    plan = read_files(downloads.join(republished, "file_name", "left_semi"), TAX_FEED)
    records = validate_records(plan)
    loadable_ids = plan.files.join(records.skipped, "file_id", "left_anti").select(
        "file_id"
    )
    revisions = materialize(
        _pair_with_previous_download(
            downloads.drop("content").join(loadable_ids, "file_id")
        )
    )

    # Each download is the new version in its own revision and the old version in the next.
    sides = F.stack(
        F.lit(2), "file_id", F.lit(True), "previous_file_id", F.lit(False)
    ).alias("file_id", "is_new")
    revision_files = revisions.select(F.col("file_id").alias("revision"), sides)
    changes = _summarise_changes(
        join_skewed(records.sound(TAX), revision_files, ["file_id"])
    )
    with_changes = revisions.join(changes, "file_id", "left").fillna(0)
    return with_changes.select(*revisions.columns, *changes.drop("file_id").columns)


def _pair_with_previous_download(files: DataFrame) -> DataFrame:
    """Pair each download with its `previous_file_id`, excluding the first download of each file name."""
    versions = number_rows(files, ["file_name"], DOWNLOAD_ORDER, "version")
    previous = versions.select("file_name", F.col("version") + 1, "file_id")
    paired = versions.join(
        previous.toDF("file_name", "version", "previous_file_id"),
        ["file_name", "version"],
    )
    return paired.select("file_name", "file_id", "previous_file_id")


def _summarise_changes(records: DataFrame) -> DataFrame:
    is_new = F.col("is_new")
    companies = records.groupBy("revision", "registry_code").agg(
        F.bool_or(is_new).alias("in_new"),
        F.bool_or(~is_new).alias("in_old"),
        sum_where(is_new, "turnover").alias("new"),
        sum_where(~is_new, "turnover").alias("old"),
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    return companies.groupBy(F.col("revision").alias("file_id")).agg(
        F.count_if(~in_old).alias("companies_added"),
        F.count_if(~in_new).alias("companies_removed"),
        F.count_if(in_new & in_old & ~F.col("new").eqNullSafe(F.col("old"))).alias(
            "companies_changed"
        ),
        F.sum(F.zeroifnull("new") - F.zeroifnull("old")).alias("turnover_change"),
    )
