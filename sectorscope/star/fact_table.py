"""Fact table writes: append, deduplicate, delete stale facts and rebuild partitions."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.frames import (
    collect_distinct_values,
    isin_null_safe,
    union_by_name,
)
from sectorscope.operators.joins import broadcast_if_small, join_null_safe, join_skewed
from sectorscope.operators.keys import assign_consecutive_ids, with_monotonic_ids
from sectorscope.schemas import REVENUE_FACT, TURNOVER_FACT
from sectorscope.scratch import checkpoint, materialize
from sectorscope.sources.inputs import Delivery
from sectorscope.star.facts import facts_to_store, turnover_facts, with_tax_turnover
from sectorscope.warehouse import TableSpec, Warehouse
from sectorscope.warehouse.changes import delete_matching
from sectorscope.warehouse.layout import FACT_TAX, FACT_TURNOVER

DELETED_DUPLICATES = TableSpec(
    "deleted_fact_copies", {"id": "bigint", "kept_id": "bigint"}, key=("id",)
)

_VALUE_COLUMNS = list(TURNOVER_FACT)
_LABEL_PATTERN = re.compile(
    r"run(?P<run_no>\d+)-?(?P<name>.*?)(?:_ids(?P<start>\d+)-(?P<stop>\d+))?"
)


class FactWrite(NamedTuple):
    """Metadata for a run's write to the fact table.

    The label is committed with the rows, so the next ID can be determined without a table scan.
    """

    run_no: int
    name: str
    ids: range

    @property
    def label(self) -> str:
        return f"run{self.run_no}-{self.name}_ids{self.ids.start}-{self.ids.stop}"


def fact_writes(warehouse: Warehouse) -> dict[int, FactWrite]:
    """Return the committed writes, keyed by run number."""
    labels = (
        warehouse.table(FACT_TURNOVER).labels() if warehouse.has(FACT_TURNOVER) else ()
    )
    parsed = (
        match.groups("0") for match in map(_LABEL_PATTERN.fullmatch, labels) if match
    )
    return {
        int(run): FactWrite(int(run), name, range(int(start), int(stop)))
        for run, name, start, stop in parsed
    }


def next_run_number(warehouse: Warehouse) -> int:
    return max(fact_writes(warehouse), default=0) + 1


def append_facts(
    warehouse: Warehouse, facts: DataFrame, run_no: int, name: str = ""
) -> None:
    """Append all rows, continuing the existing ID sequence. Does nothing if the run has already committed a write."""
    if run_no not in fact_writes(warehouse):
        facts_with_ids, write = with_next_ids(
            warehouse, checkpoint(with_monotonic_ids(facts)), run_no, name
        )
        warehouse.table(FACT_TURNOVER).append(facts_with_ids, write.label)


def unseen_facts(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Return the delivery's facts that have no exact match in the table, reading only the delivery's years."""
    table = warehouse.table(FACT_TURNOVER)
    if not table.has_files():
        return facts_to_store(delivery)
    existing = table.read().where(
        isin_null_safe(
            "report_year", collect_distinct_values(delivery.reports, "report_year")
        )
    )
    return facts_to_store(delivery, existing)


def with_next_ids(
    warehouse: Warehouse, facts: DataFrame, run_no: int, name: str
) -> tuple[DataFrame, FactWrite]:
    """Assign validated, consecutive IDs after the highest ever issued, and return the facts and their `FactWrite`.

    `facts` must already have IDs from `with_monotonic_ids`.
    """
    facts_with_ids, ids = assign_consecutive_ids(facts, after=_next_id(warehouse) - 1)
    return facts_with_ids.withColumn("run_no", F.lit(run_no)), FactWrite(
        run_no, name, ids
    )


def delete_duplicates(warehouse: Warehouse) -> None:
    """Deduplicate stored facts that differ only by ID, keeping the lowest ID.

    The IDs to delete are first recorded in `DELETED_DUPLICATES`. The affected year partitions are then
    rewritten atomically, so an interruption at any point loses no data and a rerun completes the job.
    """
    table = warehouse.table(FACT_TURNOVER)
    deletion_log = warehouse.table(DELETED_DUPLICATES)
    facts = table.read()
    counts = facts.groupBy(_VALUE_COLUMNS).agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicates = join_null_safe(
        facts, counts.where(F.col("copies") > 1), _VALUE_COLUMNS
    ).where(F.col("id") > F.col("kept_id"))
    deletion_log.append(duplicates.join(deletion_log.read(), "id", "left_anti"))
    delete_matching(table, deletion_log.read().select("id"))


def facts_with_duplicate_counts(warehouse: Warehouse) -> DataFrame:
    """Return each stored fact with the count and lowest ID of its deleted duplicates."""
    deleted = warehouse.read(DELETED_DUPLICATES).toDF("deleted_id", "id")
    duplicate_stats = deleted.groupBy("id").agg(
        F.count("*").alias("copies_deleted"),
        F.min("deleted_id").alias("lowest_deleted_id"),
    )
    return (
        warehouse.read(FACT_TURNOVER)
        .join(duplicate_stats, "id", "left")
        .fillna({"copies_deleted": 0})
    )


def delete_stale_facts(warehouse: Warehouse) -> None:
    """Deduplicate stored facts that differ only in tax turnover, keeping the version with the current total.

    This fixes the double counting caused by append-mode refreshes, even if a total has reverted to an
    earlier amount. If no version has the current total, the most recently added one is kept. Unlike a
    rebuild, this needs no source data and preserves the IDs of the remaining facts.
    """
    table = warehouse.table(FACT_TURNOVER)
    dedup_key = list(REVENUE_FACT)
    facts = table.read().withColumnRenamed("tax_turnover", "carried")
    # Find candidates by hash only. A fact selected by a hash collision forms its own group below and is kept.
    hashed = facts.withColumn("hash", F.xxhash64(*dedup_key))
    dup_hashes = materialize(
        hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    candidates = hashed.join(
        broadcast_if_small(dup_hashes, dup_hashes.count()), "hash", "left_semi"
    ).drop("hash")
    versions = materialize(
        with_tax_turnover(candidates, warehouse.table(FACT_TAX).read())
    )
    precedence = F.struct(F.col("carried").eqNullSafe(F.col("tax_turnover")), "id")
    ids_to_keep = versions.groupBy(dedup_key).agg(F.max(precedence)["id"].alias("id"))
    delete_matching(
        table,
        materialize(
            versions.join(ids_to_keep, "id", "left_anti").select("id", "report_year")
        ),
    )


def rebuild_affected_years(
    warehouse: Warehouse, all_data: Delivery, late_data: Delivery, run_no: int
) -> list[int | None]:
    """Rebuild from `all_data` only the report year partitions that `late_data` can affect.

    The result matches a full rebuild, without rewriting the other partitions.
    Returns the rebuilt years.
    """
    reports_with_late_lines = join_skewed(
        all_data.reports,
        late_data.lines.select("report_id").distinct(),
        ["report_id"],
        "left_semi",
    )
    affected = (
        late_data.tax.withColumnRenamed("tax_year", "report_year"),
        late_data.reports,
        reports_with_late_lines,
    )
    years = collect_distinct_values(
        union_by_name(df.select("report_year") for df in affected), "report_year"
    )
    reports = all_data.reports.where(isin_null_safe("report_year", years))
    filtered = Delivery(
        all_data.tax.where(isin_null_safe("tax_year", years)), all_data.lines, reports
    )
    facts_with_ids, write = with_next_ids(
        warehouse,
        checkpoint(with_monotonic_ids(turnover_facts(filtered))),
        run_no,
        "years",
    )
    warehouse.table(FACT_TURNOVER).replace_partitions(
        facts_with_ids, years, write.label
    )
    return years


def _next_id(warehouse: Warehouse) -> int:
    if next_id := max(
        (write.ids.stop for write in fact_writes(warehouse).values()), default=0
    ):
        return next_id
    # Fall back to a table scan only if no label records an ID range yet.
    tables = [
        warehouse.table(spec)
        for spec in (FACT_TURNOVER, DELETED_DUPLICATES)
        if warehouse.has(spec)
    ]
    max_ids = [
        table.read().agg(F.max("id")).first()[0]
        for table in tables
        if table.has_files()
    ]
    return max(filter(None, max_ids), default=0) + 1
