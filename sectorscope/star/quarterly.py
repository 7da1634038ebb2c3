"""The end-to-end quarterly pipeline: stage the source files, then refresh the star schema."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sectorscope.ingest.records import ReadPlan
from sectorscope.ingest.staging import stage_files
from sectorscope.session import run_concurrently
from sectorscope.sources.inputs import Delivery
from sectorscope.star.refresh import Mode, refresh_star
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import (
    DIM_ACTIVITY,
    DIM_COMPANY,
    STAGED,
    STAGING_TABLES,
)
from sectorscope.warehouse.previews import preview_tables

PreviewHandler = Callable[[DataFrame], None]


class StagingIncomplete(RuntimeError):
    """Raised when a star schema refresh starts before all staging tables are loaded."""


def run_quarter(
    warehouse: Warehouse,
    read_plans: Sequence[ReadPlan],
    mode: Mode = "append",
    all_tax: bool = False,
    on_preview: PreviewHandler | None = None,
) -> int:
    """Stage the tax and register files concurrently, refresh the star schema, and return the run number.

    Rerunning with the same files is idempotent, whether the previous run succeeded or was interrupted
    at any stage. `mode` and `all_tax` are passed to `refresh_star`. `on_preview` receives the `preview_tables`
    output for the staging tables and both dimensions, which remains readable after staging is dropped.
    """
    # Clear staging so that leftovers from an interrupted run aren't mistaken for part of this run's load.
    warehouse.drop(*STAGING_TABLES)
    run_concurrently(
        warehouse.spark,
        *(functools.partial(stage_files, warehouse, plan) for plan in read_plans),
    )
    return model_staged_files(warehouse, mode, all_tax, on_preview)


def model_staged_files(
    warehouse: Warehouse,
    mode: Mode = "append",
    all_tax: bool = False,
    on_preview: PreviewHandler | None = None,
) -> int:
    """Refresh the star schema from the staging tables, then drop them.

    Intended for orchestrators that run the staging loads as separate tasks.
    """
    # Facts built before the tax data is staged would be stored permanently without their tax turnover.
    missing_tables = [
        spec.name for spec in STAGING_TABLES if not warehouse.has(spec, STAGED)
    ]
    if missing_tables:
        raise StagingIncomplete(
            f"load {', '.join(missing_tables)} before refreshing the star"
        )
    run_no = refresh_star(
        warehouse, Delivery(*map(warehouse.read, STAGING_TABLES)), mode, all_tax
    )
    if on_preview:
        on_preview(
            preview_tables(
                {
                    spec.name: warehouse.read(spec)
                    for spec in (*STAGING_TABLES, DIM_COMPANY, DIM_ACTIVITY)
                }
            )
        )
    warehouse.drop(*STAGING_TABLES)
    return run_no
