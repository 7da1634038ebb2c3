"""Fault injection: crash a job after a table's data files are written but before they are committed."""

import contextlib
from unittest import mock

from sectorscope.filesystem import FileSystem


class SimulatedCrash(RuntimeError):
    pass


@contextlib.contextmanager
def stop_at_write(table, action):
    """Raise `SimulatedCrash` instead of committing a write of type `action` to `table`."""
    original_make_empty_file = FileSystem.make_empty_file

    def commit_or_crash(fs, marker_path):
        if f"/{table}/" in marker_path and f".{action}." in marker_path:
            raise SimulatedCrash(f"stopped while writing {table}")
        original_make_empty_file(fs, marker_path)

    with mock.patch.object(FileSystem, "make_empty_file", commit_or_crash):
        yield
