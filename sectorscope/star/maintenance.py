"""Maintenance operations for a live warehouse. Each call applies one delivery or one repair.

Run and delivery numbers continue from the stored state. The caller's `delivery_id` (letters, digits, `_`
and `-`) is an idempotency key: a new ID adds the delivery, and a repeated ID only resumes an interrupted call.
"""

import functools

from pyspark.sql import DataFrame

from sectorscope.operators.frames import isin_null_safe
from sectorscope.session import run_concurrently
from sectorscope.sources.inputs import Delivery
from sectorscope.star import corrections, fact_table
from sectorscope.star.dimensions import ACTIVITY, COMPANY, load_dimension
from sectorscope.star.facts import turnover_facts_with_duplicates
from sectorscope.star.refresh import resume_refresh, store_tax
from sectorscope.warehouse import Table, Warehouse


def append_rows(warehouse: Warehouse, delivery: Delivery, delivery_id: str) -> int:
    """Append the delivery's joined rows to the fact table without deduplication, and return their `run_no`."""
    resume_refresh(warehouse)
    write_name = f"delivery-{delivery_id}"
    matching_runs = (
        write.run_no
        for write in fact_table.fact_writes(warehouse).values()
        if write.name == write_name
    )
    run_no = next(matching_runs, fact_table.next_run_number(warehouse))
    fact_table.append_facts(
        warehouse, turnover_facts_with_duplicates(delivery), run_no, write_name
    )
    return run_no


def merge_facts(
    warehouse: Warehouse, delivery: Delivery, delivery_id: str
) -> DataFrame:
    """Merge the delivery into the current facts, and return them with a `change_kind` column."""
    delivery_no = _delivery_number(
        warehouse.table(corrections.CURRENT_FACTS), delivery_id
    )
    corrections.merge_facts(warehouse, delivery, delivery_no)
    return corrections.read_with_change_kind(
        warehouse, corrections.CURRENT_FACTS, delivery_no
    )


def merge_declarations(
    warehouse: Warehouse, tax: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge tax rows into the current declarations, and return them with a `change_kind` column."""
    delivery_no = _delivery_number(
        warehouse.table(corrections.DECLARATIONS), delivery_id
    )
    corrections.merge_declarations(warehouse, tax, delivery_no)
    return corrections.read_with_change_kind(
        warehouse, corrections.DECLARATIONS, delivery_no
    )


def rebuild_years(warehouse: Warehouse, all_data: Delivery, late_data: Delivery) -> int:
    """Update the star schema from `all_data`, rewriting only the years affected by `late_data`.

    Returns the `run_no`.
    """
    _require_facts(warehouse)
    run_no = fact_table.next_run_number(warehouse)
    load = functools.partial(load_dimension, warehouse, run_no=run_no)
    run_concurrently(
        warehouse.spark,
        lambda: load(COMPANY, late_data.tax),
        lambda: load(ACTIVITY, late_data.lines),
    )
    years = fact_table.rebuild_affected_years(warehouse, all_data, late_data, run_no)
    store_tax(
        warehouse,
        all_data.tax.where(isin_null_safe("tax_year", years)),
        all_years=False,
    )
    return run_no


def delete_stale_facts(warehouse: Warehouse) -> None:
    """Delete stale versions of each fact, keeping the one with the current tax total."""
    _require_facts(warehouse)
    fact_table.delete_stale_facts(warehouse)


def _require_facts(warehouse: Warehouse) -> None:
    resume_refresh(warehouse)
    if not fact_table.fact_writes(warehouse):
        raise LookupError(f"there is no fact table in {warehouse.root}")


def _delivery_number(table: Table, delivery_id: str) -> int:
    """Return the delivery's number in this table, assigning and recording the next one if the delivery is new."""
    numbers_by_id = {
        name: int(number)
        for number, _, name in (label.partition("-") for label in table.labels())
    }
    if delivery_id not in numbers_by_id:
        numbers_by_id[delivery_id] = len(numbers_by_id) + 1
        table.mark(f"{numbers_by_id[delivery_id]}-{delivery_id}")
    return numbers_by_id[delivery_id]
