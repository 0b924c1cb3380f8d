"""Fault injection helpers that simulate a cluster failure between two writes of a job."""

from unittest.mock import patch

from gridcast.sources.versioned import VersionedTable


class Stopped(Exception):
    """Raised to simulate a job failure."""


def fail_before_write(table_name):
    """Return a patch that, while active, raises `Stopped` before a write to `table_name` starts."""
    original_next_folder = VersionedTable.next_folder

    def patched_next_folder(table, *args):
        if table.folder.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        return original_next_folder(table, *args)

    return patch.object(VersionedTable, "next_folder", patched_next_folder)
