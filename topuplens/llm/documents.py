"""Shared document helpers: join keys, fold assignment and batched text processing.

A document is a row with ``doc_id`` and ``text``. Operators select only the columns they need, so
extra columns never cause name conflicts. Results are keyed by the ``doc`` struct, which holds the
id and a hash of the text. Rows with null or duplicate ids are therefore still evaluated on their
own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topuplens.operators.scaling import broadcast_if_small, is_small
from topuplens.workspace import materialize

DOC_FIELD = "doc struct<doc_id: bigint, text_hash: bigint>"
CHUNK_BYTES = 2 * 1024**2
CHUNK_ROWS = 4096
# Maximum number of 64-bit cells in the broadcast Bloom filter table.
FILTER_CELLS = 2**20
_BITS_PER_KEY = 3
# Above this load, the filter's false positive rate would exceed 50%.
_MAX_KEYS_PER_CELL = 32


def doc_key(docs: DataFrame) -> Column:
    """Build the ``doc`` join key. As a struct, it matches even when the id is null."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(docs["text"]).alias("text_hash")).alias("doc")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def is_in_fold(n_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string maps to ``fold``. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``CHUNK_BYTES``, not counting their first text."""
    for batch in filter(len, batches):
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + CHUNK_BYTES // max_rows
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[list[bytes]], Sequence],
    fields: str,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return one row per document, with ``doc`` and the ``fields`` computed by ``map_fn``."""
    ddl = f"{DOC_FIELD}, {fields}"
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, max_rows):
            columns = map_fn(chunk["text"].to_pylist())
            yield pa.record_batch([chunk["doc"], *columns], schema=schema)

    return docs.select(doc_key(docs), text_bytes()).mapInArrow(map_batches, ddl)


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[list[bytes]], np.ndarray],
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Keep the rows whose text satisfies ``predicate``, with all columns and without a shuffle."""

    def compute_mask(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], max_rows)
        return pa.array(
            np.concatenate([predicate(chunk["text"].to_pylist()) for chunk in chunks])
        )

    return docs.where(arrow_udf(compute_mask, "boolean")(text_bytes()))


def drop_documents(
    docs: DataFrame, rejected: DataFrame, filter_cells: int = FILTER_CELLS
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the ``doc`` key, preserving all columns.

    The key count affects only how much text is shuffled. Small key sets are broadcast. For larger
    ones, a Bloom filter is broadcast and only its possible matches are shuffled for the join. All
    rows are shuffled once the keys would saturate the filter (about 33 million keys by default).
    """
    keys = materialize(rejected.select("doc"))
    is_rejected = doc_key(docs) == keys["doc"]
    if is_small(keys):
        return docs.join(broadcast(keys), is_rejected, "left_anti")
    if keys.count() > filter_cells * _MAX_KEYS_PER_CELL:
        return docs.join(keys, is_rejected, "left_anti")

    cell, bits = _bloom_filter_bits(keys["doc"], filter_cells)
    bloom = materialize(
        keys.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    )
    cell, bits = _bloom_filter_bits(doc_key(docs), filter_cells)
    might_match = (cell == bloom["cell"]) & (
        bits.bitwiseAND(bitwise_not(bloom["bits"])) == 0
    )
    unmatched = docs.join(broadcast(bloom), might_match, "left_anti")
    candidates = docs.join(broadcast(bloom), might_match, "left_semi")
    return unmatched.union(candidates.join(keys, is_rejected, "left_anti"))


def _bloom_filter_bits(key: Column, n_cells: int) -> tuple[Column, Column]:
    """Return a key's cell index and bitmask in a blocked Bloom filter."""
    hashed = xxhash64(key)
    one = lit(1).cast("long")
    shifts = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (call_function("shiftleft", one, shift) for shift in shifts)
    cell = shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % n_cells
    return cell, reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)


def sample_per_label(df: DataFrame, hash_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows per non-null ``label``, adding a zero-based ``rank``.

    Sampling is based on the hash of ``hash_col``, so it is independent of row order. Each label
    is prefiltered to about twice the sample size before the rows are shuffled.
    """
    counts = broadcast_if_small(materialize(df.groupBy("label").count()))
    uniform = xxhash64(hash_col) / 2.0**64 + 0.5
    candidates = (
        df.join(counts, "label").where(uniform * col("count") <= 2 * size).drop("count")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform, hash_col)) - 1
    return candidates.distinct().withColumn("rank", rank).where(col("rank") < size)
