"""Jobs that discover, store, ingest and audit downloads."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.periods import is_before
from sectorscope.ingest import (
    lake,
    manifests,
    records,
    revisions,
    sheets,
    staging,
    strict,
)
from sectorscope.ingest.feeds import (
    REGISTER_FEED,
    REPORTS,
    REVENUE,
    TAX,
    TAX_FEED,
    Feed,
)
from sectorscope.operators.frames import (
    cast_decimals_to_double,
    create_literal_df,
    union_by_name,
)
from sectorscope.plans.common import (
    DOWNLOAD_CUTOFF,
    DOWNLOAD_TABLES,
    load_downloads,
    load_revenue_lines,
    load_feed,
    load_tax_rows,
)
from sectorscope.session import run_concurrently
from sectorscope.sources.inputs import read_input
from sectorscope.sources.links import LinkScope
from sectorscope.sql import query_warehouse
from sectorscope.star.dimensions import ACTIVITY, COMPANY
from sectorscope.warehouse import Warehouse

SHEET_TURNOVER = r"""
    WITH eligible AS (
        SELECT table_name, max(data_type) FILTER (WHERE column_name = 'Kaive') AS turnover_type
        FROM sheet_columns WHERE column_name IN ('EMTAK', 'Kaive')
        GROUP BY table_name HAVING count(*) = 2
    ), amounts AS (
        SELECT table_name, cells['EMTAK'].text AS activity_code,
               regexp_substr(cells['Kaive'].text, r'\A-?[0-9]{1,15}(\.[0-9]+)?\z') AS written,
               coalesce(cells['Kaive'].number, double(written)) AS amount,
               try_cast(amount AS DECIMAL(38, 15)) AS exact
        FROM sheet_rows
    ), totals AS (
        SELECT table_name, activity_code, count(*) AS row_count,
               coalesce(if(every(double(exact) <=> amount), double(try_sum(exact)), NULL), sum(amount)) AS turnover
        FROM amounts GROUP BY table_name, activity_code
    )
    SELECT * FROM totals JOIN eligible USING (table_name)
"""


def register_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract annual report archive links from each fetched page."""
    pages = read_input(spark, data_dir, "listing_pages")
    return manifests.extract_file_links(pages, [manifests.REGISTER_LISTING]).drop(
        "source_name"
    )


def tax_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarterly tax file links from each fetched page."""
    pages = read_input(spark, data_dir, "listing_pages")
    return manifests.extract_file_links(pages, [manifests.TAX_LISTING]).drop(
        "source_name"
    )


def links_after_heading(
    spark: SparkSession,
    data_dir: str,
    *,
    heading: str = manifests.REGISTER_LISTING.scope.heading
) -> DataFrame:
    """Extract all links in the block after `heading`, including those the manifest's file filter excludes."""
    return manifests.extract_all_links(
        read_input(spark, data_dir, "listing_pages"), LinkScope(heading=heading)
    )


def links_in_container(
    spark: SparkSession,
    data_dir: str,
    *,
    element_id: str = manifests.TAX_LISTING.scope.element_id
) -> DataFrame:
    """Extract all links in the element with `element_id`, including those the manifest's file filter excludes."""
    return manifests.extract_all_links(
        read_input(spark, data_dir, "listing_pages"), LinkScope(element_id=element_id)
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files linked from the current pages that have never been downloaded."""
    pages = read_input(spark, data_dir, "listing_pages")
    return manifests.find_pending_files(
        pages, _load_all_downloads(spark, data_dir), manifests.LISTINGS
    )


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = DOWNLOAD_CUTOFF
) -> DataFrame:
    """Land downloads in the data lake in two batches split at `cutoff`, and return the lake inventory."""
    warehouse = Warehouse(spark, warehouse_dir)
    downloads = _load_all_downloads(spark, data_dir)
    before_cutoff = is_before(cutoff, "fetched_at")
    for batch_filter in (before_cutoff, ~before_cutoff):
        lake.land_downloads(warehouse, downloads.where(batch_filter))
    return lake.build_lake_inventory(warehouse, list(DOWNLOAD_TABLES))


def extract_archive_members(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract all members of the current register archives into the data lake, and list them."""
    warehouse = Warehouse(spark, warehouse_dir)
    lake.extract_members(warehouse, load_downloads(spark, data_dir, REGISTER_FEED))
    return warehouse.read(lake.MEMBERS)


def ingest_tax_files(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the quarterly tax files into staging, and return the staged rows."""
    return _ingest(spark, data_dir, warehouse_dir, TAX_FEED).drop("dataset")


def ingest_register_archives(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the register archives into the revenue and report staging tables, and return the rows of both."""
    return _ingest(spark, data_dir, warehouse_dir, REGISTER_FEED)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the requested Excel sheets as tables, and return the cells of all loaded tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    sheets.load_sheets(warehouse, read_input(spark, data_dir, "workbooks"))
    return sheets.read_stored_cells(warehouse)


def query_loaded_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    sql: str = SHEET_TURNOVER
) -> DataFrame:
    """Load the requested sheets and query them with SQL. The default query sums turnover per table and activity."""
    warehouse = Warehouse(spark, warehouse_dir)
    sheets.load_sheets(warehouse, read_input(spark, data_dir, "workbooks"))
    return query_warehouse(warehouse, sql)


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every sheet in each readable workbook."""
    return sheets.infer_column_types(read_input(spark, data_dir, "workbooks"))


def tax_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tax download's load status, any rejection reason and the count of records with corrupt text."""
    return records.audit_files(load_feed(spark, data_dir, TAX_FEED)).drop("dataset")


def register_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's target dataset, load status and any rejection reason."""
    return records.audit_files(load_feed(spark, data_dir, REGISTER_FEED)).drop(
        "damaged_records"
    )


def tax_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in tax files: each header layout and its missing required columns."""
    return records.summarise_header_layouts(
        load_downloads(spark, data_dir, TAX_FEED), TAX
    )


def tax_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserts, deletes and updates between successive downloads of each tax file."""
    return cast_decimals_to_double(
        revisions.find_tax_revisions(load_downloads(spark, data_dir, TAX_FEED))
    )


def quarantined_values(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all unparseable amounts, years and dates in the loadable files."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_quarantine(feed: Feed) -> DataFrame:
        table = warehouse.table(staging.quarantine_spec(feed))
        table.replace(records.find_unparseable_values(load_feed(spark, data_dir, feed)))
        return table.read()

    quarantine_dfs = run_concurrently(
        spark, *(functools.partial(write_quarantine, feed) for feed in DOWNLOAD_TABLES)
    )
    return union_by_name(quarantine_dfs).drop("file_name", "faulty_record")


def strict_loads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each staging and dimension table atomically, retry rejected loads with corrections, and list attempts."""
    warehouse = Warehouse(spark, warehouse_dir)
    tax_records, register_records = run_concurrently(
        spark,
        lambda: records.validate_records(load_feed(spark, data_dir, TAX_FEED)),
        lambda: records.validate_records(load_feed(spark, data_dir, REGISTER_FEED)),
    )
    loads = [
        strict.build_strict_staging_load(warehouse, tax_records, TAX),
        strict.build_strict_staging_load(warehouse, register_records, REVENUE),
        strict.build_strict_staging_load(warehouse, register_records, REPORTS),
        strict.build_strict_dimension_load(
            warehouse, COMPANY, load_tax_rows(spark, data_dir)
        ),
        strict.build_strict_dimension_load(
            warehouse, ACTIVITY, load_revenue_lines(spark, data_dir)
        ),
    ]
    attempts_per_load = run_concurrently(
        spark, *(functools.partial(strict.load_or_retry, load) for load in loads)
    )
    return create_literal_df(
        spark,
        [attempt for attempts in attempts_per_load for attempt in attempts],
        strict.ATTEMPT_COLUMNS,
    )


def _load_all_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        load_downloads(spark, data_dir, feed).withColumn(
            "source_name", F.lit(feed.name)
        )
        for feed in DOWNLOAD_TABLES
    )


def _ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    staging.stage_files(warehouse, load_feed(spark, data_dir, feed))
    return cast_decimals_to_double(
        staging.read_staged_records(warehouse, feed).drop("file_name")
    )
