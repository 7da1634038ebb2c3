"""Data quality jobs that check the typed input before and after it is loaded into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.analytics import quality
from sectorscope.operators.frames import cast_decimals_to_double, union_by_name
from sectorscope.plans.common import (
    CUTOFF,
    load_facts,
    load_revenue_lines,
    load_annual_reports,
)
from sectorscope.sources.inputs import read_delivery, read_input
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.previews import PREVIEW_COLUMNS, preview_tables

STAGING_PREVIEW = TableSpec("staging_preview", PREVIEW_COLUMNS)

# Logical primary key of each table; these constraints are not enforced.
INTENDED_KEYS = {
    "tax_quarters": ("registry_code", "tax_year", "tax_quarter"),
    "revenue_lines": ("report_id", "activity_code"),
    "annual_reports": ("report_id",),
}


def staging_profile(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile each staged column's type, nulls and distinct values. Also write the `staging_preview` table."""
    Warehouse(spark, warehouse_dir).table(STAGING_PREVIEW).replace(
        staging_preview(spark, data_dir)
    )
    return union_by_name(
        quality.profile_columns(_read_staged_values(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in INTENDED_KEYS
    )


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, size and five arbitrary rows of each staged table, with one output row per cell."""
    return preview_tables(
        {table: _read_staged_values(spark, data_dir, table) for table in INTENDED_KEYS}
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that could fan out or break star schema joins. Key values are cast to string."""
    max_key_columns = max(map(len, INTENDED_KEYS.values()))

    def find_violations(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        padded_key = [
            *map(F.col, key_columns),
            *[F.lit(None)] * (max_key_columns - len(key_columns)),
        ]
        return quality.find_key_violations(
            _read_staged_values(spark, data_dir, table), key_columns
        ).select(
            F.lit(table).alias("table_name"),
            *(
                column.cast("string").alias(f"key_{position}")
                for position, column in enumerate(padded_key, start=1)
            ),
            "problem",
            "row_count",
            "variants",
        )

    return union_by_name(
        find_violations(table, key_columns)
        for table, key_columns in INTENDED_KEYS.items()
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged revenue lines by activity and load outcome."""
    return cast_decimals_to_double(
        quality.reconcile_lines(read_delivery(spark, data_dir))
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the two sources cover each company and year."""
    return quality.compute_source_coverage(read_delivery(spark, data_dir))


def refresh_double_counts(
    spark: SparkSession, data_dir: str, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Measure the double counting per sector that appending to a star schema built at `cutoff` would cause."""
    return cast_decimals_to_double(
        quality.find_double_counts(read_delivery(spark, data_dir), cutoff)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue lines whose amount changed between consecutive loads."""
    return cast_decimals_to_double(
        quality.find_restatements(load_revenue_lines(spark, data_dir))
    )


def report_publication_delay(
    spark: SparkSession, data_dir: str, *, months_allowed: int = 7
) -> DataFrame:
    """Measure annual report publication delays. The default allows six months, plus one for the next load."""
    return quality.compute_publication_delays(
        load_annual_reports(spark, data_dir), months_allowed
    )


def report_audit_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of reports for manual review, stratified by year and size class."""
    return quality.draw_audit_sample(load_facts(spark, data_dir), seed)


def _read_staged_values(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_input(spark, data_dir, table).drop("loaded_at")
