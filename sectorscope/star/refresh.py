"""Refresh the star schema from a delivery in three steps.

1. `stage_changes` computes the new companies, activities and facts, and writes them to staging.
   It also writes the delivered tax rows, overwriting their tax year partitions.
2. `publish_changes` validates all staged keys before writing anything to the star schema.
3. `complete_run` records the run and drops the staging tables.

A run interrupted in the first step leaves the star schema unchanged. After that, staging holds
everything the run needs, so `resume_refresh` can finish it without the delivery.
"""

from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import union_by_name
from sectorscope.operators.keys import (
    MONOTONIC_ID,
    check_primary_key,
    with_monotonic_ids,
)
from sectorscope.schemas import TURNOVER_FACT
from sectorscope.session import run_concurrently
from sectorscope.sources.inputs import Delivery
from sectorscope.star.dimensions import (
    ACTIVITY,
    COMPANY,
    Dimension,
    new_members,
    prefilter_new_key_rows,
    quarantine_null_keys,
)
from sectorscope.star.fact_table import (
    fact_writes,
    next_run_number,
    unseen_facts,
    with_next_ids,
)
from sectorscope.star.facts import facts_to_store
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.layout import FACT_TAX, FACT_TURNOVER, RUN_COLUMN

Mode = Literal["append", "rebuild"]

NEW_COMPANIES = TableSpec("stg_new_companies", COMPANY.table.columns)
NEW_ACTIVITIES = TableSpec("stg_new_activities", ACTIVITY.table.columns)
NEW_FACTS = TableSpec("stg_new_facts", TURNOVER_FACT | MONOTONIC_ID)
STAGED_CHANGES = (NEW_COMPANIES, NEW_ACTIVITIES, NEW_FACTS)

_RUN_COUNTS = (
    "new_companies",
    "new_activities",
    "new_facts",
    "tax_rows_set_aside",
    "lines_set_aside",
)
COMPLETED_RUNS = TableSpec(
    "completed_runs", RUN_COLUMN | dict.fromkeys(_RUN_COUNTS, "bigint"), key=("run_no",)
)


class Run(NamedTuple):
    """A single refresh run. Its `label` is the idempotency key for its writes."""

    number: int
    mode: Mode

    @property
    def label(self) -> str:
        return f"run{self.number}-{self.mode}"


def refresh_star(
    warehouse: Warehouse,
    delivery: Delivery,
    mode: Mode = "append",
    all_tax: bool = False,
) -> int:
    """Resume any interrupted run, load the delivery into the star schema, and return the new run number.

    'append' inserts new facts and never updates existing ones. If a late quarter changes a tax total,
    the table then contains both the old and the new fact. 'rebuild' avoids this by overwriting the
    fact table from the delivery, which must then contain the full history.

    A delivery must contain all tax rows for each tax year it covers. Stored tax years missing from
    it are preserved, unless the mode is 'rebuild' or `all_tax` indicates that it covers every year.
    """
    run = stage_changes(warehouse, delivery, mode, all_tax)
    publish_changes(warehouse, run)
    complete_run(warehouse, run)
    return run.number


def resume_refresh(warehouse: Warehouse) -> int | None:
    """Finish a run that was interrupted after staging and return its number, or `None` if there is none."""
    run = _find_pending_run(warehouse)
    if run is None:
        # Any leftover staging data is either incomplete or belongs to a completed run.
        warehouse.drop(*STAGED_CHANGES)
        return None
    publish_changes(warehouse, run)
    complete_run(warehouse, run)
    return run.number


def stage_changes(
    warehouse: Warehouse,
    delivery: Delivery,
    mode: Mode = "append",
    all_tax: bool = False,
) -> Run:
    """Resume any interrupted run, then stage the delivery's new rows and quarantine those with null keys."""
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be one of {get_args(Mode)}, not {mode!r}")
    resume_refresh(warehouse)
    run = Run(next_run_number(warehouse), mode)
    facts = (
        unseen_facts(warehouse, delivery)
        if mode == "append"
        else facts_to_store(delivery)
    )

    def stage_members(
        staging_spec: TableSpec, dimension: Dimension, df: DataFrame
    ) -> None:
        warehouse.table(staging_spec).replace(
            new_members(warehouse, dimension, df, run.number)
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(NEW_FACTS).replace(with_monotonic_ids(facts)),
        lambda: stage_members(
            NEW_COMPANIES,
            COMPANY,
            prefilter_new_key_rows(warehouse, COMPANY, delivery.tax),
        ),
        lambda: stage_members(NEW_ACTIVITIES, ACTIVITY, delivery.lines),
        lambda: quarantine_null_keys(warehouse, COMPANY, delivery.tax, run.number),
        lambda: quarantine_null_keys(warehouse, ACTIVITY, delivery.lines, run.number),
        lambda: store_tax(warehouse, delivery.tax, all_tax or mode == "rebuild"),
    )
    warehouse.table(NEW_FACTS).mark(run.label)
    return run


def store_tax(warehouse: Warehouse, tax: DataFrame, all_years: bool) -> None:
    """Overwrite the `FACT_TAX` partitions for the years in `tax`, or the whole table if `all_years` is set."""
    table = warehouse.table(FACT_TAX)
    df = tax if "loaded_at" in tax.columns else tax.withColumn("loaded_at", F.lit(None))
    if all_years:
        table.replace(df)
    else:
        table.replace_partitions(df)


def publish_changes(warehouse: Warehouse, run: Run) -> None:
    """Write the staged rows to the star schema. A `KeyViolation` in any table leaves all three unchanged."""
    if run.number in fact_writes(warehouse):
        return

    def read_and_validate(staging_spec: TableSpec, dimension: Dimension) -> DataFrame:
        members = warehouse.read(staging_spec)
        check_primary_key(members, dimension.table.key)
        return members

    companies, activities, (facts, fact_write) = run_concurrently(
        warehouse.spark,
        lambda: read_and_validate(NEW_COMPANIES, COMPANY),
        lambda: read_and_validate(NEW_ACTIVITIES, ACTIVITY),
        lambda: with_next_ids(
            warehouse, warehouse.read(NEW_FACTS), run.number, run.mode
        ),
    )
    # Write dimensions first so that readers never see a fact referencing a missing dimension row.
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(COMPANY.table).append(companies, run.label),
        lambda: warehouse.table(ACTIVITY.table).append(activities, run.label),
    )
    table = warehouse.table(FACT_TURNOVER)
    if run.mode == "append":
        table.append(facts, fact_write.label)
    else:
        table.replace(facts, fact_write.label)


def complete_run(warehouse: Warehouse, run: Run) -> None:
    """Record the run's row counts in `COMPLETED_RUNS`, then drop its staging tables."""
    specs_by_metric = {
        "new_companies": NEW_COMPANIES,
        "new_activities": NEW_ACTIVITIES,
        "tax_rows_set_aside": COMPANY.set_aside,
        "lines_set_aside": ACTIVITY.set_aside,
    }
    written = union_by_name(
        warehouse.read(spec)
        .where(F.col("run_no") == run.number)
        .select(F.lit(metric).alias("kind"))
        for metric, spec in specs_by_metric.items()
    )
    summary = written.agg(
        *(
            F.count_if(F.col("kind") == metric).alias(metric)
            for metric in specs_by_metric
        )
    ).withColumns(
        {
            "run_no": F.lit(run.number),
            "new_facts": F.lit(len(fact_writes(warehouse)[run.number].ids)),
        }
    )
    warehouse.table(COMPLETED_RUNS).append(summary, run.label)
    warehouse.drop(*STAGED_CHANGES)


def _find_pending_run(warehouse: Warehouse) -> Run | None:
    """Return the fully staged run not yet recorded as complete, if any. Its facts may already be written."""
    next_number = next_run_number(warehouse)
    candidate_runs = (
        Run(number, mode)
        for number in (next_number - 1, next_number)
        for mode in get_args(Mode)
    )
    staged_runs = (run for run in candidate_runs if warehouse.has(NEW_FACTS, run.label))
    return next(
        (run for run in staged_runs if not warehouse.has(COMPLETED_RUNS, run.label)),
        None,
    )
