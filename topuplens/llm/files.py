"""Binary file I/O on shared storage: Spark lists the files and tasks stream their contents.

Spark has no binary file writer, and its reader loads each file fully into memory. Tasks use Arrow
file systems instead, which support mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from topuplens.workspace import Location


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. An existing folder must be empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    return location.make_folder()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file in ``folder`` matching a glob pattern."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(str(folder)).select("path", "length")


def file_name(path: str) -> str:
    return path.rpartition("/")[2]


def partition_file_name(extension: str) -> str:
    """Return a file name for the current partition that is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}.{extension}"


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so readers never see a partial file.

    A retried task overwrites its previous output.
    """
    filesystem, path = _resolve_uri(folder)
    tmp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(tmp_path, f"{path}/{name}")
