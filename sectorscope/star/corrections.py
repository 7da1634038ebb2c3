"""Upserted tables in which a correction overwrites the old value, whereas the star schema keeps both.

`maintenance` assigns the delivery numbers. Audit columns record which deliveries inserted and
last updated each row, and merging a delivery is idempotent.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.periods import quarter_number
from sectorscope.operators.frames import (
    conform_to_schema,
    collect_distinct_values,
    isin_null_safe,
    union_by_name,
)
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.schemas import (
    ANNUAL_REPORT,
    LOADED_AT,
    MONEY,
    MONEY_SUM,
    TURNOVER_FACT,
)
from sectorscope.scratch import materialize
from sectorscope.session import run_concurrently
from sectorscope.sources.inputs import Delivery
from sectorscope.star.facts import (
    COMPANY_YEAR,
    LINE_KEY,
    turnover_facts_with_duplicates,
    yearly_tax,
)
from sectorscope.warehouse import Table, TableSpec, Warehouse
from sectorscope.warehouse.changes import delete_matching

_DELIVERY_AUDIT_COLUMNS = {"inserted_in": "int", "changed_in": "int"}
_DECLARATION = {
    "registry_code": "string",
    "company_name": "string",
    "tax_year": "int",
    "quarter_no": "int",
}

# The company name is part of the key because members of a tax group declare under one registry code.
DECLARATIONS = TableSpec(
    "current_declarations",
    _DECLARATION
    | {"turnover": MONEY, "county": "string"}
    | LOADED_AT
    | _DELIVERY_AUDIT_COLUMNS,
    key=tuple(_DECLARATION),
    partition="tax_year",
)
CURRENT_FACTS = TableSpec(
    "current_facts",
    TURNOVER_FACT | _DELIVERY_AUDIT_COLUMNS,
    key=tuple(LINE_KEY),
    partition="report_year",
)

# Input history for `merge_facts`, needed because a line, its report and its tax rows may arrive years apart.
DELIVERED_LINES = TableSpec(
    "delivered_lines",
    dict.fromkeys(LINE_KEY, "string") | {"revenue": MONEY} | LOADED_AT,
)
DELIVERED_REPORTS = TableSpec("delivered_reports", ANNUAL_REPORT | LOADED_AT)
DELIVERED_TAX = TableSpec(
    "delivered_tax",
    {"registry_code": "string", "tax_year": "int", "turnover": MONEY_SUM},
)


def merge_declarations(warehouse: Warehouse, tax: DataFrame, delivery_no: int) -> None:
    """Upsert the latest row per declaration, so that a duplicated or corrected quarter is counted once."""
    order_columns = ["loaded_at", "turnover", "county"]
    declarations = tax.withColumn("quarter_no", quarter_number()).dropna(
        subset=["registry_code", "quarter_no"]
    )
    latest = max_row_per_key(
        declarations.select(*_DECLARATION, *order_columns),
        DECLARATIONS.key,
        order_columns,
    )
    is_newer = _select_struct_fields("new", order_columns) > _select_struct_fields(
        "old", order_columns
    )
    _upsert(
        warehouse.table(DECLARATIONS),
        latest,
        collect_distinct_values(tax, "tax_year"),
        is_newer,
        delivery_no,
    )


def merge_facts(warehouse: Warehouse, delivery: Delivery, delivery_no: int) -> None:
    """Upsert one fact per report and activity from its latest line, latest header and all tax rows to date.

    Only reports affected by a line, header or tax row in the delivery are recomputed.
    """
    table = warehouse.table(CURRENT_FACTS)
    tax, lines, reports = _accumulate_delivery(
        warehouse, delivery, f"delivery{delivery_no}"
    )
    if table.has_files():
        with_new_tax = join_skewed(
            reports, yearly_tax(delivery.tax), COMPANY_YEAR, "left_semi"
        )
        report_ids = union_by_name(
            df.select("report_id")
            for df in (delivery.lines, delivery.reports, with_new_tax)
        )
        affected_ids = materialize(report_ids.distinct())
        lines, reports = (
            join_skewed(df, affected_ids, ["report_id"], "left_semi")
            for df in (lines, reports)
        )
    # The latest lines and headers are unique by key, so their join needs no deduplication.
    latest = Delivery(
        tax,
        max_row_per_key(lines, LINE_KEY, ["loaded_at", "revenue"]),
        max_row_per_key(
            reports, ["report_id"], ["loaded_at", *COMPANY_YEAR, "period_end"]
        ),
    )
    facts = conform_to_schema(turnover_facts_with_duplicates(latest), TURNOVER_FACT)
    # A new header can move a fact to another year partition, so include the years of older headers too.
    _upsert(
        table,
        facts,
        collect_distinct_values(reports, "report_year"),
        F.lit(True),
        delivery_no,
    )


def read_with_change_kind(
    warehouse: Warehouse, spec: TableSpec, delivery_no: int
) -> DataFrame:
    """Read a merged table, adding `change_kind`: inserted, updated or unchanged by its latest delivery."""
    change_kind = (
        F.when(F.col("inserted_in") == delivery_no, "inserted")
        .when(F.col("changed_in") == delivery_no, "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.read(spec)
        .withColumn("change_kind", change_kind)
        .drop(*_DELIVERY_AUDIT_COLUMNS, *LOADED_AT)
    )


def superseded_reports(reports: DataFrame) -> DataFrame:
    """Return the reports superseded by one with a later first load time for the same company and year."""
    key = [*COMPANY_YEAR, "report_id"]
    first_loads = (
        reports.dropna(subset=key)
        .groupBy(key)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    current = max_row_per_key(
        first_loads, COMPANY_YEAR, ["first_loaded_at", "report_id"]
    )
    return first_loads.join(current, key, "left_anti").select(key)


def delete_superseded(fact_table: Table, reports: DataFrame) -> None:
    """Delete the facts of superseded reports, even if the amending report has no lines."""
    delete_matching(fact_table, materialize(superseded_reports(reports)))


def _accumulate_delivery(
    warehouse: Warehouse, delivery: Delivery, label: str
) -> Delivery:
    """Idempotently append the delivery to the history tables and return the full history."""
    tax, lines, reports = map(
        warehouse.table, (DELIVERED_TAX, DELIVERED_LINES, DELIVERED_REPORTS)
    )
    run_concurrently(
        warehouse.spark,
        lambda: tax.append(
            yearly_tax(delivery.tax).toDF(*DELIVERED_TAX.columns), label
        ),
        lambda: lines.append(delivery.lines.dropna(subset=LINE_KEY), label),
        lambda: reports.append(delivery.reports.dropna(subset=["report_id"]), label),
    )
    return Delivery(tax.read(), lines.read(), reports.read())


def _upsert(
    table: Table,
    source: DataFrame,
    years: Collection[int | None],
    update_condition: Column,
    delivery_no: int,
) -> None:
    """Upsert `source`, which must be unique by key, into the given year partitions.

    `update_condition` compares the `new` and `old` structs to decide whether a matched row is replaced.
    """
    new, old = F.col("new"), F.col("old")
    target = (
        table.read()
        .where(isin_null_safe(table.spec.partition, years))
        .select(F.struct("*").alias("old"))
    )
    join_condition = [new[name].eqNullSafe(old[name]) for name in table.spec.key]
    value_columns = [
        name for name in source.columns if name not in (*table.spec.key, *LOADED_AT)
    ]
    use_new = old.isNull() | (new.isNotNull() & update_condition)
    is_changed = old.isNull() | (
        use_new
        & (
            _select_struct_fields("new", value_columns)
            != _select_struct_fields("old", value_columns)
        )
    )
    joined = source.select(F.struct("*").alias("new")).join(
        target, join_condition, "full"
    )
    merged = joined.select(
        *(
            F.when(use_new, new[name]).otherwise(old[name]).alias(name)
            for name in source.columns
        ),
        F.coalesce(old["inserted_in"], F.lit(delivery_no)).alias("inserted_in"),
        F.when(is_changed, delivery_no)
        .otherwise(old["changed_in"])
        .alias("changed_in"),
    )
    table.replace_partitions(merged, years)


def _select_struct_fields(struct_name: str, field_names: Sequence[str]) -> Column:
    """Build a struct of the given fields for comparison. Struct comparisons are null-safe and order nulls first."""
    return F.struct(*(f"{struct_name}.{name}" for name in field_names))
