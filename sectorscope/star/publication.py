"""Export the star schema as plain Parquet folders, for tools that don't support the warehouse's batch layout."""

import functools
import hashlib
import uuid

from sectorscope.filesystem import FileSystem
from sectorscope.session import run_concurrently
from sectorscope.warehouse import Table, TableSpec, Warehouse
from sectorscope.warehouse.layout import STAR_SCHEMA_TABLES

# Maps each table folder published by this process to its version marker. Only these folders may be overwritten.
_published: dict[str, str] = {}


def publish_star(warehouse: Warehouse, folder: str) -> list[str]:
    """Export the current rows of each star schema table to a subfolder of `folder`, and return the paths.

    Each table is written to a hidden temporary folder and then renamed, so readers never see a partial
    write and an interrupted call can be retried. Up-to-date tables are skipped. An older version is
    overwritten only if this process published it. Any other data at a target path is not owned by the
    library, so `FileExistsError` is raised before anything is written.
    """
    fs = FileSystem(warehouse.spark, folder)
    snapshots = {spec: warehouse.read(spec) for spec in STAR_SCHEMA_TABLES}
    targets = {spec: f"{folder.rstrip('/')}/{spec.name}" for spec in STAR_SCHEMA_TABLES}
    markers = {
        spec: _version_marker(warehouse.table(spec)) for spec in STAR_SCHEMA_TABLES
    }
    outdated = [
        spec
        for spec in STAR_SCHEMA_TABLES
        if not fs.exists(f"{targets[spec]}/{markers[spec]}")
    ]
    for target in map(targets.get, outdated):
        can_overwrite = target in _published and fs.exists(
            f"{target}/{_published[target]}"
        )
        if fs.exists(target) and not can_overwrite:
            raise FileExistsError(
                f"{target} holds other data; remove it, or publish to a new folder"
            )

    def publish_table(spec: TableSpec) -> None:
        temp_path = f"{folder.rstrip('/')}/_{spec.name}-{uuid.uuid4().hex}"
        try:
            snapshots[spec].write.parquet(temp_path)
            fs.make_empty_file(f"{temp_path}/{markers[spec]}")
            if targets[spec] in _published:
                fs.remove_folder(targets[spec])
            fs.rename(temp_path, targets[spec])
            _published[targets[spec]] = markers[spec]
        finally:
            fs.remove_folder(temp_path)

    if outdated:
        run_concurrently(
            warehouse.spark,
            *(functools.partial(publish_table, spec) for spec in outdated),
        )
    return list(targets.values())


def _version_marker(table: Table) -> str:
    """Return a marker file name that changes on every table write. The `_` prefix makes Parquet readers skip it."""
    return f"_VERSION-{hashlib.sha256(' '.join(table.current_folders()).encode()).hexdigest()[:32]}"
