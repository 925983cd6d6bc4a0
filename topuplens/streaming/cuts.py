"""Split a micro-batch by offset range into chunks that can be committed separately."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.operators.offsets import PARTITION, offset_ranges, with_batch_no
from topuplens.workspace import (
    Location,
    ManagedDirectory,
    cached,
    kept_for_retry,
    get_shared_dir,
)

# Up to this many chunks, rescanning the batch for each is cheaper than staging a copy.
MAX_RESCAN_CHUNKS = 4


class BatchProgress(NamedTuple):
    """State for resuming a batch after a failed attempt.

    ``name`` must identify the same records in every attempt. Their offset ranges are saved under it
    in ``folder``. ``reached`` holds each partition's ``commits`` so far and its ``next_offset``.
    """

    name: str
    folder: Location
    reached: DataFrame


@dataclass(frozen=True)
class BatchChunker:
    """Splits each partition's range into equal ``parts`` of at most ``max_offsets`` offsets.

    Offsets are unique within a partition, so this also caps its record count, regardless of skew.
    """

    parts: int = 1
    max_offsets: int | None = None

    def __post_init__(self) -> None:
        if self.parts < 1 or (self.max_offsets is not None and self.max_offsets < 1):
            raise ValueError("parts and max_offsets must be positive")

    def for_each_part(
        self,
        batch: DataFrame,
        process: Callable[[DataFrame], None],
        staging_dir: Location | None = None,
        progress: BatchProgress | None = None,
    ) -> None:
        """Process the non-empty chunks in offset order, without caching any messages.

        ``batch`` is scanned several times. With few chunks, each is a filter on it. With many, they
        are staged once in a temporary directory under ``staging_dir`` (default: the shared
        directory), so each chunk reads only its own rows.

        With ``progress``, the uncommitted records are split across the remaining chunks.
        """
        if self == NO_CHUNKING:
            if not batch.isEmpty():
                process(batch)
            return
        with _open_offset_ranges(batch, progress) as ranges, cached(
            self._widths(ranges)
        ) as chunk_sizes:
            non_empty_chunks = _get_known_non_empty_chunks(chunk_sizes)
            if not non_empty_chunks:
                return
            chunked = with_batch_no(batch, chunk_sizes).select(
                *batch.columns, "batch_no"
            )
            if max(non_empty_chunks) < MAX_RESCAN_CHUNKS:
                _process_chunks_by_filter(chunked, non_empty_chunks, process)
            else:
                _process_chunks_via_staging(
                    chunked, staging_dir or get_shared_dir(batch.sparkSession), process
                )

    def _widths(self, ranges: DataFrame) -> DataFrame:
        resume_offset = greatest("from_offset", "next_offset")
        begin = F.min(resume_offset)
        end = F.max("until_offset")
        remaining_chunks = greatest(self.parts - zeroifnull(F.max("commits")), lit(1))
        chunk_size = least(
            integer_divide(end - begin - 1, remaining_chunks) + 1, lit(self.max_offsets)
        )
        pending_ranges = ranges.filter(resume_offset < col("until_offset"))
        return pending_ranges.groupBy(*PARTITION).agg(
            begin.alias("begin_offset"),
            end.alias("end_offset"),
            chunk_size.alias("batch_offsets"),
            collect_set("from_offset").alias("first_offsets"),
        )


NO_CHUNKING = BatchChunker()


@contextmanager
def _open_offset_ranges(
    batch: DataFrame, progress: BatchProgress | None
) -> Iterator[DataFrame]:
    """Yield offset ranges per input split, with prior attempts' ``commits`` and ``next_offset``."""
    # Records with a null position belong to no chunk, so they must not affect the chunk count.
    ranges = offset_ranges(
        batch.withColumn("split", spark_partition_id()), "split"
    ).dropna()
    if progress is None:
        yield ranges.withColumns({"commits": lit(0), "next_offset": col("from_offset")})
        return
    with kept_for_retry(
        ranges, progress.folder, f"ranges-{progress.name}"
    ) as saved_ranges:
        yield saved_ranges.join(progress.reached, PARTITION, "left")


def _get_known_non_empty_chunks(chunk_sizes: DataFrame) -> set[int]:
    """Return the IDs of chunks holding a partition's last record, or its first in any input split.

    Only the other chunks can fall within an offset gap, so only they need an emptiness check.
    """
    offset = col("msg_offset")
    begin = col("begin_offset")
    boundary_offsets = explode(array_append("first_offsets", col("end_offset") - 1))
    known_offsets = chunk_sizes.withColumn("msg_offset", boundary_offsets).filter(
        offset >= begin
    )
    chunk_ids = known_offsets.select(
        integer_divide(offset - begin, col("batch_offsets"))
    ).distinct()
    return {chunk_id for (chunk_id,) in chunk_ids.collect()}


def _process_chunks_by_filter(
    chunked: DataFrame, non_empty_chunks: set[int], process: Callable[[DataFrame], None]
) -> None:
    for chunk_id in range(max(non_empty_chunks) + 1):
        chunk = chunked.filter(col("batch_no") == chunk_id).drop("batch_no")
        if chunk_id in non_empty_chunks or not chunk.isEmpty():
            process(chunk)


def _process_chunks_via_staging(
    chunked: DataFrame, staging_dir: Location, process: Callable[[DataFrame], None]
) -> None:
    reader = chunked.sparkSession.read.schema(chunked.drop("batch_no").schema)
    temp_dir = ManagedDirectory(staging_dir, "parts")
    try:
        chunked.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(
            temp_dir.path
        )
        partition_dirs = [
            name for name in temp_dir.names() if name.startswith("batch_no=")
        ]
        for name in sorted(
            partition_dirs, key=lambda name: int(name.removeprefix("batch_no="))
        ):
            process(reader.parquet((temp_dir / name).path))
    finally:
        temp_dir.remove()
