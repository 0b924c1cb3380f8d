"""Binary file I/O for Spark tasks on a shared file system or object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.storage import is_empty_folder, qualify_path


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, raising rather than overwriting if it has content."""
    if not is_empty_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` once it is complete.

    Readers never see partial files from a failed task, and a retry overwrites any files that the
    task had already committed.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = posixpath.join(path, f"_{uuid.uuid4().hex}.partial")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(path, name))


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` of each matching file, partitioned by file size, without reading content."""
    return spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern).select(
        "path"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe="/:@")
    )
