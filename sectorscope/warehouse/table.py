"""Parquet tables with atomic writes, so that a job can be safely interrupted at any point.

Spark can neither overwrite Parquet that it is reading nor append to it atomically. Every write
therefore goes to a new batch folder, which becomes visible once its commit marker exists:

    fact_turnover/batch=000002.append.run1.9f3c1a2b/report_year=2023/part-...parquet

An interrupted write leaves the table unchanged, and concurrent readers keep their snapshot. Each
table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sectorscope.filesystem import FileSystem
from sectorscope.operators.frames import (
    conform_to_schema,
    isin_null_safe,
    create_literal_df,
)
from sectorscope.schemas import Columns, to_ddl
from sectorscope.scratch import new_scratch_path

_COMMIT_MARKER = "_COMMITTED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Batch folders created by this process, keyed by table folder. The process never deletes any others.
_made: dict[str, list[str]] = {}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, key, partition column and sort order within files.

    A `clustered` table is range-partitioned into files by that sort order, which costs a
    shuffle per write but lets a lookup skip nearly all files.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition: str | None = None
    sort: tuple[str, ...] = ()
    clustered: bool = False


class _Batch(NamedTuple):
    folder: str
    number: int
    action: str
    label: str


class Table:
    """A handle to a stored table. Obtain one from `Warehouse.table`."""

    def __init__(
        self, spark: SparkSession, files: FileSystem, root: str, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.folder = f"{root}/{spec.name}"
        self._files = files

    def exists(self) -> bool:
        return bool(self._history())

    def create_if_absent(self) -> None:
        if not self.exists():
            self._commit(self._new_folder("create"))

    def labels(self) -> set[str]:
        """Return the labels of all writes committed since the table was created."""
        return {batch.label for batch in self._history() if batch.label}

    def has_batch(self, label: str) -> bool:
        return label in self.labels()

    def mark(self, label: str) -> None:
        """Commit a label without writing rows."""
        self._commit(self._new_folder("create", label))

    def has_files(self) -> bool:
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes don't affect the returned DataFrame."""
        folders = self.current_folders()
        if not folders:
            return create_literal_df(self.spark, [], self.spec.columns)
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", self.folder
        )
        return reader.parquet(*folders).select(*self.spec.columns)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. A labelled append is idempotent: retrying it after a restart is a no-op."""
        if not self.has_batch(label):
            self._commit(self._write(df, "append", label))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(self._write(df, "replace", label))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[Any] | None = None,
        label: str = "",
    ) -> None:
        """Overwrite the given partitions, or by default those present in `df`. Other partitions are untouched."""
        if partition_values is not None and not partition_values:
            return
        filtered = (
            df
            if partition_values is None
            else df.where(isin_null_safe(self.spec.partition, partition_values))
        )
        folder = self._write(filtered, "partitions", label)
        for value in partition_values or ():
            # An emptied partition still needs a folder, to supersede its previous version.
            self._files.make_folder(
                f"{folder}/{self.spec.partition}={_NULL_PARTITION if value is None else value}"
            )
        self._commit(folder)

    def drop(self) -> None:
        """Drop the table if it exists. Only batches written by this process are deleted from disk."""
        if self.exists():
            created_folders = _made.setdefault(self.folder, [])
            folders_to_delete = list(created_folders)
            self._commit(self._new_folder("drop"))
            for folder in folders_to_delete:
                self._files.remove_folder(folder)
                created_folders.remove(folder)

    def current_folders(self) -> list[str]:
        """Return the plain Parquet folders in the current snapshot. Data in any other folder is obsolete."""
        current: list[str] = []
        replaced_partitions: set[str] = set()
        for batch in reversed(self._history()):
            if batch.action == "create":
                continue
            data_folders = (
                self._files.glob(f"{batch.folder}/*=*")
                if self.spec.partition
                else [batch.folder]
            )
            current += [
                folder
                for folder in data_folders
                if _basename(folder) not in replaced_partitions
            ]
            if batch.action == "replace":
                break
            if batch.action == "partitions":
                replaced_partitions.update(map(_basename, data_folders))
        return sorted(current)

    def obsolete_folders(self) -> list[str]:
        """Return the folders whose Parquet files were superseded, dropped or left by an interrupted write.

        An operator may delete those files once no job is running. The commit markers must be kept.
        """
        pattern = (
            f"{self.folder}/batch=*/*=*/*.parquet"
            if self.spec.partition
            else f"{self.folder}/batch=*/*.parquet"
        )
        return sorted(
            {path.rpartition("/")[0] for path in self._files.glob(pattern)}
            - set(self.current_folders())
        )

    def _batches(self) -> list[_Batch]:
        batches = []
        for marker in self._files.glob(f"{self.folder}/batch=*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, action, label, _ = (
                _basename(folder).removeprefix("batch=").split(".")
            )
            batches.append(_Batch(folder, int(number), action, label))
        return sorted(batches, key=lambda batch: batch.number)

    def _history(self) -> list[_Batch]:
        """Return the batches committed since the table was last dropped."""
        batches = self._batches()
        last_drop_number = max(
            (batch.number for batch in batches if batch.action == "drop"), default=0
        )
        return [batch for batch in batches if batch.number > last_drop_number]

    def _new_folder(self, action: str, label: str = "") -> str:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_' and '-': {label!r}"
            )
        number = max((batch.number for batch in self._batches()), default=0) + 1
        folder = (
            f"{self.folder}/batch={number:06d}.{action}.{label}.{uuid.uuid4().hex[:8]}"
        )
        _made.setdefault(self.folder, []).append(folder)
        return folder

    def _write(self, df: DataFrame, action: str, label: str = "") -> str:
        folder = self._new_folder(action, label)
        partition_columns = [self.spec.partition] if self.spec.partition else []
        conformed = conform_to_schema(df, self.spec.columns)
        if self.spec.clustered:
            # Include the key so that a skewed sort value can be split across range partitions.
            conformed = conformed.repartitionByRange(
                *partition_columns, *self.spec.sort, *self.spec.key
            )
        if self.spec.sort:
            conformed = conformed.sortWithinPartitions(
                *partition_columns, *self.spec.sort
            )
        conformed.write.parquet(folder, partitionBy=partition_columns)
        return folder

    def _commit(self, folder: str) -> None:
        self._files.make_empty_file(f"{folder}/{_COMMIT_MARKER}")


class Warehouse:
    """A collection of tables under `root`, which defaults to a new folder in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._files = FileSystem(spark, self.root)
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating an empty one if it does not exist."""
        table = self._open(spec)
        table.create_if_absent()
        return table

    def has(self, spec: TableSpec, label: str = "") -> bool:
        """Return whether the table exists and, if a label is given, has a committed write with that label."""
        table = self._open(spec)
        return table.has_batch(label) if label else table.exists()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an existing table. This never writes to the warehouse."""
        if not self.has(spec):
            raise LookupError(f"there is no table {spec.name} in {self.root}")
        return self._open(spec).read()

    def drop(self, *specs: TableSpec) -> None:
        """Drop the given tables if they exist."""
        for spec in specs:
            self._open(spec).drop()

    def _open(self, spec: TableSpec) -> Table:
        return self._tables.setdefault(
            spec.name, Table(self.spark, self._files, self.root, spec)
        )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
