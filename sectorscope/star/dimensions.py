"""The insert-only (SCD Type 0) company and activity dimensions. Members keep their original values."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.codes import nace_code
from sectorscope.functions.periods import quarter_number
from sectorscope.operators.joins import MAX_BROADCAST_ROWS
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.schemas import REVENUE_LINE, TAX_ROW
from sectorscope.scratch import materialize
from sectorscope.session import run_concurrently
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.changes import find_new_rows, insert_if_absent
from sectorscope.warehouse.layout import DIM_ACTIVITY, DIM_COMPANY, RUN_COLUMN

log = logging.getLogger(__name__)


def companies(tax: DataFrame) -> DataFrame:
    """Return one row per company in the tax data, with the name and county from its latest complete row."""
    # Encoding the period as one number allows hash aggregation, so only a company's distinct variants are sorted.
    period = F.coalesce(
        F.col("tax_year").cast("bigint"), F.lit(-(2**32))
    ) * 5 + F.zeroifnull(quarter_number())
    grouped = tax.dropna(subset=["registry_code"]).groupBy(
        "registry_code", "company_name", "county"
    )
    variants = grouped.agg(F.max(period).alias("period")).withColumns(
        {"named": F.isnotnull("company_name"), "located": F.isnotnull("county")}
    )
    latest = max_row_per_key(
        variants, ["registry_code"], ["named", "located", "period"]
    )
    return latest.select("registry_code", "company_name", "county")


def activities(lines: DataFrame) -> DataFrame:
    """Return the distinct activity codes in the revenue lines, with their NACE codes."""
    return (
        lines.select("activity_code")
        .dropna()
        .distinct()
        .withColumn("nace_code", nace_code())
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table, the function deriving its members from staged rows, and its null-key quarantine table."""

    table: TableSpec
    members: Callable[[DataFrame], DataFrame]
    set_aside: TableSpec

    @property
    def key(self) -> str:
        return self.table.key[0]


NULL_KEY_TAX_ROWS = TableSpec(
    "tax_rows_without_company", RUN_COLUMN | TAX_ROW, partition="run_no"
)
NULL_KEY_LINES = TableSpec(
    "lines_without_activity", RUN_COLUMN | REVENUE_LINE, partition="run_no"
)

COMPANY = Dimension(DIM_COMPANY, companies, NULL_KEY_TAX_ROWS)
ACTIVITY = Dimension(DIM_ACTIVITY, activities, NULL_KEY_LINES)


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame, run_no: int
) -> int:
    """Insert new members, quarantine rows with a null key, and return the number of quarantined rows."""
    members = dimension.members(rows).withColumn("run_no", F.lit(run_no))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_null_keys(warehouse, dimension, rows, run_no),
        lambda: insert_if_absent(warehouse.table(dimension.table), members),
    )
    null_key_count = (
        warehouse.read(dimension.set_aside).where(F.col("run_no") == run_no).count()
    )
    if null_key_count:
        table_name = dimension.set_aside.name
        log.warning(
            "run %d: %d rows with a null %s went to %s",
            run_no,
            null_key_count,
            dimension.key,
            table_name,
        )
    return null_key_count


def new_members(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame, run_no: int
) -> DataFrame:
    """Return the members that `load_dimension` would insert."""
    return find_new_rows(
        warehouse.table(dimension.table), dimension.members(rows)
    ).withColumn("run_no", F.lit(run_no))


def prefilter_new_key_rows(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Return a superset of the rows with new keys, filtering out the rest only if `rows` needs no shuffle."""
    table = warehouse.table(dimension.table)
    if not table.has_files():
        return rows
    new_keys = materialize(
        find_new_rows(table, rows.select(dimension.key).dropna().distinct())
    )
    key_count = new_keys.count()
    if key_count > MAX_BROADCAST_ROWS:
        return rows
    return (
        rows.join(F.broadcast(new_keys), dimension.key, "left_semi")
        if key_count
        else rows.limit(0)
    )


def quarantine_null_keys(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame, run_no: int
) -> None:
    """Write rows with a null dimension key to the run's partition of the quarantine table."""
    null_key_rows = rows.where(F.isnull(dimension.key)).withColumn(
        "run_no", F.lit(run_no)
    )
    warehouse.table(dimension.set_aside).replace_partitions(
        null_key_rows.hint("rebalance"), [run_no]
    )
