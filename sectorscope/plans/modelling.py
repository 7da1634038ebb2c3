"""Jobs that build and refresh the star schema.

Jobs with a `cutoff` replay the input history as two batches: first the rows loaded before that
date, then either all rows or the remaining ones. They never replay into non-empty tables: they
raise an error, or skip the replay where documented. Use `star.maintenance` to load a single batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.analytics.quality import compute_deletion_impact
from sectorscope.functions.periods import is_before
from sectorscope.operators.frames import cast_decimals_to_double, union_by_name
from sectorscope.plans.common import (
    BASE_YEARS,
    CUTOFF,
    DOWNLOAD_TABLES,
    load_current_star,
    load_facts,
    load_revenue_lines,
    load_feed,
    replay_warehouse,
    load_annual_reports,
    load_tax_rows,
)
from sectorscope.scratch import new_scratch_path
from sectorscope.sources.inputs import read_delivery
from sectorscope.star import corrections, fact_table, maintenance, publication, refresh
from sectorscope.star.dimensions import ACTIVITY, COMPANY, Dimension, load_dimension
from sectorscope.star.facts import MARKET
from sectorscope.star.history import COMPANY_HISTORY, company_versions
from sectorscope.star.quarterly import run_quarter
from sectorscope.star.views import denormalize_star, query_star, read_star
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import FACT_REVENUE, FACT_TURNOVER, STAR_SCHEMA_TABLES

COMPANY_LOOKUP = """
    SELECT registry_code, report_year, activity_code, nace_code,
           sum(revenue) AS revenue, max(tax_turnover) AS tax_turnover
    FROM fact_turnover
    JOIN dim_company USING (registry_code)
    LEFT JOIN dim_activity USING (activity_code)
    WHERE registry_code = :registry_code AND array_contains(:years, report_year)
    GROUP BY ALL
"""


def quarterly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    mode: refresh.Mode = "append",
) -> DataFrame:
    """Run the full quarterly pipeline on the downloads, and aggregate the stored facts by sector and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_quarter(
        warehouse, [load_feed(spark, data_dir, feed) for feed in DOWNLOAD_TABLES], mode
    )
    known_company_count = F.count_distinct(
        F.when(F.col("has_company"), F.col("registry_code"))
    ).alias("known_companies")
    return cast_decimals_to_double(
        denormalize_star(read_star(warehouse))
        .groupBy(MARKET)
        .agg(*_fact_totals(), known_company_count)
    )


def load_previews(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the quarterly pipeline, and return the schema, size and five rows of each staging and dimension table."""
    previews: list[DataFrame] = []
    read_plans = [load_feed(spark, data_dir, feed) for feed in DOWNLOAD_TABLES]
    run_quarter(Warehouse(spark, warehouse_dir), read_plans, on_preview=previews.append)
    return union_by_name(previews)


def build_star_schema(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all typed input rows into a new or existing star schema, and return the denormalised facts."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.refresh_star(warehouse, read_delivery(spark, data_dir))
    return cast_decimals_to_double(denormalize_star(read_star(warehouse)))


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Refresh a star schema with pre-cutoff rows, then twice with all rows; return facts with their run numbers."""
    warehouse = replay_warehouse(spark, warehouse_dir, *STAR_SCHEMA_TABLES)
    full_batch = read_delivery(spark, data_dir)
    for batch in (full_batch.where(is_before(cutoff)), full_batch, full_batch):
        refresh.refresh_star(warehouse, batch)
    return cast_decimals_to_double(warehouse.read(FACT_TURNOVER))


def rebuild_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Build a star schema from pre-cutoff rows, then refresh it in rebuild mode, which leaves no stale facts."""
    warehouse = replay_warehouse(spark, warehouse_dir, *STAR_SCHEMA_TABLES)
    full_batch = read_delivery(spark, data_dir)
    refresh.refresh_star(warehouse, full_batch.where(is_before(cutoff)))
    refresh.refresh_star(warehouse, full_batch, "rebuild")
    return cast_decimals_to_double(warehouse.read(FACT_TURNOVER).drop("id"))


def publish_star(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    publish_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Publish the pre-cutoff star schema as Parquet, rebuild and republish it, and return the published rows."""
    warehouse = replay_warehouse(spark, warehouse_dir, *STAR_SCHEMA_TABLES)
    full_batch = read_delivery(spark, data_dir)
    output_dir = publish_dir or new_scratch_path(spark, "published")
    for batch in (full_batch.where(is_before(cutoff)), full_batch):
        refresh.refresh_star(warehouse, batch, "rebuild")
        publication.publish_star(warehouse, output_dir)
    tables = (
        spark.read.parquet(f"{output_dir}/{spec.name}").select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in reversed(STAR_SCHEMA_TABLES)
    )
    return cast_decimals_to_double(
        union_by_name(tables, allow_missing=True).drop("run_no")
    )


def delete_stale_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Delete facts with stale tax turnover. If no star schema exists, build one with two refreshes first."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not fact_table.fact_writes(warehouse):
        full_batch = read_delivery(spark, data_dir)
        for batch in (full_batch.where(is_before(cutoff)), full_batch):
            refresh.refresh_star(warehouse, batch)
    fact_table.delete_stale_facts(warehouse)
    return cast_decimals_to_double(warehouse.read(FACT_TURNOVER).drop("id"))


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Simulate crash recovery: interrupt the second refresh after its fact write, resume it, and count the facts."""
    warehouse = replay_warehouse(spark, warehouse_dir, *STAR_SCHEMA_TABLES)
    full_batch = read_delivery(spark, data_dir)
    refresh.refresh_star(warehouse, full_batch.where(is_before(cutoff)))
    refresh.publish_changes(warehouse, refresh.stage_changes(warehouse, full_batch))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    refresh.resume_refresh(reopened_warehouse)
    facts_by_market = denormalize_star(read_star(reopened_warehouse)).groupBy(MARKET)
    return cast_decimals_to_double(
        facts_by_market.agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("revenue").alias("total_revenue"),
            F.count_if("has_company").alias("facts_with_company"),
        )
    )


def load_company_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Load the company dimension in two batches; the second only inserts new companies."""
    return _load_in_two_batches(
        warehouse_dir, COMPANY, load_tax_rows(spark, data_dir), cutoff
    )


def load_activity_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Load the activity dimension in two batches; the second only inserts new codes."""
    return _load_in_two_batches(
        warehouse_dir, ACTIVITY, load_revenue_lines(spark, data_dir), cutoff
    )


def append_fact_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Append two batches of joined rows to the fact table with consecutive ids, without deduplicating."""
    warehouse = replay_warehouse(spark, warehouse_dir, FACT_TURNOVER)
    full_batch = read_delivery(spark, data_dir)
    maintenance.append_rows(warehouse, full_batch.where(is_before(cutoff)), "replay-1")
    maintenance.append_rows(warehouse, full_batch, "replay-2")
    return cast_decimals_to_double(warehouse.read(FACT_TURNOVER))


def dedupe_fact_rows(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table and return its rows. If no fact table exists, write the joined rows first."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not fact_table.fact_writes(warehouse):
        maintenance.append_rows(warehouse, read_delivery(spark, data_dir), "replay-1")
    fact_table.delete_duplicates(warehouse)
    return cast_decimals_to_double(
        fact_table.facts_with_duplicate_counts(warehouse).drop("run_no")
    )


def rebuild_changed_years(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Rebuild only the years affected by rows loaded since `cutoff`, and return totals per sector and year.

    If no star schema exists, build one from the pre-cutoff rows first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    full_batch = read_delivery(spark, data_dir)
    if not fact_table.fact_writes(warehouse):
        refresh.refresh_star(warehouse, full_batch.where(is_before(cutoff)))
    run_no = maintenance.rebuild_years(
        warehouse, full_batch, full_batch.where(~is_before(cutoff))
    )
    facts_by_market = warehouse.read(FACT_TURNOVER).groupBy(
        "report_year", "activity_code"
    )
    return cast_decimals_to_double(
        facts_by_market.agg(
            (F.max("run_no") == run_no).alias("rebuilt"), *_fact_totals()
        )
    )


def upsert_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Upsert two batches into the current facts table, and return each row's outcome in the second merge."""
    warehouse = replay_warehouse(spark, warehouse_dir, corrections.CURRENT_FACTS)
    full_batch = read_delivery(spark, data_dir)
    maintenance.merge_facts(warehouse, full_batch.where(is_before(cutoff)), "replay-1")
    return cast_decimals_to_double(
        maintenance.merge_facts(
            warehouse, full_batch.where(~is_before(cutoff)), "replay-2"
        )
    )


def upsert_tax_declarations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Upsert two batches into the current declarations table, and return each row's outcome in the second merge."""
    warehouse = replay_warehouse(spark, warehouse_dir, corrections.DECLARATIONS)
    tax_rows = load_tax_rows(spark, data_dir)
    maintenance.merge_declarations(
        warehouse, tax_rows.where(is_before(cutoff)), "replay-1"
    )
    return cast_decimals_to_double(
        maintenance.merge_declarations(
            warehouse, tax_rows.where(~is_before(cutoff)), "replay-2"
        )
    )


def delete_superseded_reports(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the revenue facts, delete those from superseded reports, and return the impact per sector and year."""
    table = Warehouse(spark, warehouse_dir).table(FACT_REVENUE)
    table.replace(load_facts(spark, data_dir))
    facts_before_delete = table.read()
    corrections.delete_superseded(table, load_annual_reports(spark, data_dir))
    return cast_decimals_to_double(
        compute_deletion_impact(facts_before_delete, table.read())
    )


def company_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each company's name and county history."""
    table = Warehouse(spark, warehouse_dir).table(COMPANY_HISTORY)
    table.replace(company_versions(load_tax_rows(spark, data_dir)))
    return table.read()


def company_lookup_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_code: str = "20000000",
    years: Sequence[int] = BASE_YEARS,
    sql: str = COMPANY_LOOKUP,
) -> DataFrame:
    """Query the star schema with parameterised SQL for one company's revenue per activity and year."""
    star = load_current_star(spark, data_dir)
    return cast_decimals_to_double(
        query_star(star, sql, {"registry_code": registry_code, "years": list(years)})
    )


def _load_in_two_batches(
    warehouse_dir: str | None, dimension: Dimension, rows: DataFrame, cutoff: str
) -> DataFrame:
    warehouse = replay_warehouse(rows.sparkSession, warehouse_dir, dimension.table)
    load_dimension(warehouse, dimension, rows.where(is_before(cutoff)), run_no=1)
    load_dimension(warehouse, dimension, rows, run_no=2)
    return warehouse.read(dimension.table)


def _fact_totals() -> list[Column]:
    return [
        F.count("*").alias("fact_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("tax_turnover").alias("total_tax_turnover"),
    ]
