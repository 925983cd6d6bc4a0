"""Hadoop file system utilities and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_ADAPT_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Serialize the paths as "{A,B}" in the JVM; three Py4J calls per entry are much slower.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parts = joined[1:-1].split(f",{paths[0].getParent().toString()}")
        return sorted(part.rpartition("/")[2] for part in parts)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, if any."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> str:
        """Create this directory if needed and return its fully qualified path."""
        self._fs.mkdirs(self._path)
        return self._fs.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> ManagedPath:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return ManagedPath(self.spark, self.path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedPath(Location):
    """A file or directory created by the current run. Only these paths are ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class ManagedDirectory(ManagedPath):
    """A new directory with a unique name."""

    def __init__(self, parent: Location, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster does not, because its
    executors would not share it.
    """
    path = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        temp_dir = ManagedDirectory(
            Location(spark, f"file:{tempfile.gettempdir()}"), "topuplens"
        )
        temp_dir.remove_at_exit()
        path = temp_dir.path
        spark.sparkContext.setCheckpointDir(path)
    return Location(spark, path)


def create_work_dir(spark: SparkSession, label: str) -> Location:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    work_dir = ManagedDirectory(get_shared_dir(spark), label)
    work_dir.remove_at_exit()
    return work_dir


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The filter lets Catalyst prune joins and unions that use it."""
    return spark.createDataFrame([], schema).filter("false")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so the result can be reused and survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession).path)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the ``with`` block. Unlike :func:`materialize`, this leaves no files.

    Lost partitions are recomputed from lineage. Adaptive query execution sizes the partitions.
    """
    with settings_unless_set(rows.sparkSession, {_ADAPT_CACHED_PARTITIONS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_for_retry(
    rows: DataFrame, parent: Location, label: str
) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet for the ``with`` block, retaining the files if the block fails.

    A retry with the same ``label`` reads the staged files instead of recomputing ``rows``.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    for name in parent.names():
        if name.rpartition("-")[0] == label and (parent / name / "_SUCCESS").exists():
            yield reader.parquet((parent / name).path)
            return
    staging_dir = ManagedDirectory(parent, label)
    rows.write.parquet(staging_dir.path)
    yield reader.parquet(staging_dir.path)
    staging_dir.remove()


@contextmanager
def settings_unless_set(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark config defaults for the ``with`` block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
