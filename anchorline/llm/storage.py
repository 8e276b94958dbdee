"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from anchorline.sources import files


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, with an Arrow-compatible scheme."""
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    scheme, _, rest = (
        file_system.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raises `FileExistsError` if the path exists."""
    files.require_absent(spark, path)
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or run twice."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if it is local and range reads if not."""
    file_system, path = FileSystem.from_uri(uri)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
