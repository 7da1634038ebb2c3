"""All-or-nothing loads, for users who prefer a failed load to a partially loaded table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.ingest.feeds import Dataset
from sectorscope.ingest.records import ValidatedRecords
from sectorscope.star.dimensions import Dimension, load_dimension
from sectorscope.warehouse import Table, Warehouse
from sectorscope.warehouse.layout import STAGED

log = logging.getLogger(__name__)

ATTEMPT_COLUMNS = {
    "target_table": "string",
    "attempt_no": "int",
    "offered_rows": "bigint",
    "blocking_rows": "bigint",
    "accepted": "boolean",
    "stored_rows": "bigint",
}


class LoadAttempt(NamedTuple):
    target_table: str
    attempt_no: int
    offered_rows: int
    blocking_rows: int
    accepted: bool
    stored_rows: int


class LoadRejectedError(ValueError):
    """Raised when invalid input rows block a strict load. Nothing has been written."""

    def __init__(
        self, table: str, offered_rows: int, blocking_rows: int, sample_error: str
    ):
        super().__init__(
            f"{table} refused: {blocking_rows} of {offered_rows} rows block the load, such as {sample_error}"
        )
        self.offered_rows = offered_rows
        self.blocking_rows = blocking_rows


@dataclass(frozen=True)
class StrictLoad:
    """A pending load into a table. The input's `blocker` column holds each row's validation error, if any."""

    table: Table
    offered: DataFrame
    store: Callable[[DataFrame], None]

    def run(self) -> int:
        """Write the rows and return the row count, or raise `LoadRejectedError` before writing anything."""
        input_count, blocking_count, sample_error = self.offered.agg(
            F.count("*"), F.count("blocker"), F.min("blocker")
        ).first()
        if blocking_count:
            raise LoadRejectedError(
                self.table.spec.name, input_count, blocking_count, sample_error
            )
        self.store(self.offered)
        return input_count

    def corrected(self) -> "StrictLoad":
        """Return a copy of this load with the blocking rows filtered out."""
        return replace(self, offered=self.offered.where(F.isnull("blocker")))


def build_strict_staging_load(
    warehouse: Warehouse, records: ValidatedRecords, dataset: Dataset
) -> StrictLoad:
    """Build a staging table load that is rejected if any value is unparseable."""
    table = warehouse.table(dataset.staging)
    first_error = F.get("faults", 0)
    error_message = F.format_string(
        "%s '%s' in record %d of %s",
        first_error["column_name"],
        first_error["raw_value"],
        "record_no",
        "file_name",
    )
    input_df = records.offered(dataset).withColumn(
        "blocker", F.when(first_error.isNotNull(), error_message)
    )
    return StrictLoad(table, input_df, lambda valid_df: table.replace(valid_df, STAGED))


def build_strict_dimension_load(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame, run_no: int = 1
) -> StrictLoad:
    """Build a dimension load that is rejected if any key is null."""
    input_df = df.withColumn(
        "blocker", F.when(F.isnull(dimension.key), f"a null {dimension.key}")
    )
    return StrictLoad(
        warehouse.table(dimension.table),
        input_df,
        lambda valid_df: load_dimension(warehouse, dimension, valid_df, run_no),
    )


def load_or_retry(load: StrictLoad, attempt_no: int = 1) -> list[LoadAttempt]:
    """Run a strict load. If it is rejected, log the error and retry without the blocking rows."""
    table_name = load.table.spec.name
    try:
        input_count = load.run()
    except LoadRejectedError as error:
        log.warning("%s", error)
        stored_count = load.table.read().count()
        failed_attempt = LoadAttempt(
            table_name,
            attempt_no,
            error.offered_rows,
            error.blocking_rows,
            False,
            stored_count,
        )
        return [failed_attempt, *load_or_retry(load.corrected(), attempt_no + 1)]
    return [
        LoadAttempt(
            table_name, attempt_no, input_count, 0, True, load.table.read().count()
        )
    ]
