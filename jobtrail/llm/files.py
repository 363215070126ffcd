"""Streaming binary file I/O on shared storage for Spark tasks.

Tasks use Arrow file systems, which support mounted folders, HDFS and common object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from jobtrail.sources.folders import Folder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Check that the output folder is missing or empty, and return its fully qualified URI."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"the output folder {path} is not empty")
    return folder.uri()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a fully qualified URI for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task leaves no visible partial output, and its retry rewrites the file.
    """
    fs, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
