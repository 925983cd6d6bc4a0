"""Count text units, such as words or byte n-grams, and sum per-unit values for each document.

Units follow Zipf's law: a few make up most of any text, and the long tail is too big to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from topuplens.llm.documents import map_texts, text_bytes, iter_text_chunks
from topuplens.workspace import materialize

# Splits each UTF-8 text in a batch into a list of units.
Tokenizer = Callable[[list[bytes]], pa.ListArray]

MAX_BROADCAST_BYTES = 16 * 1024**2
_ENTRY_OVERHEAD = 16


def count_units(docs: DataFrame, tokenize: Tokenizer, unit_type: str) -> DataFrame:
    """Return each distinct ``unit`` in the corpus with its occurrence count ``n``."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            units = tokenize(chunk["text"].to_pylist()).flatten()
            yield pa.record_batch(_value_counts(units), names=["unit", "n"])

    chunk_counts = docs.select(text_bytes()).mapInArrow(
        count_batches, f"unit {unit_type}, n long"
    )
    return chunk_counts.groupBy("unit").agg(F.sum("n").alias("n"))


def sum_over_units(
    docs: DataFrame,
    tokenize: Tokenizer,
    lookup: DataFrame,
    head_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc``, ``n_units``, ``n_found`` in ``lookup`` and their ``total`` value per row.

    ``lookup`` (unit, n, value) should be materialized and can be any size. Its most frequent
    units, up to ``head_bytes``, are broadcast and looked up map-side. Only the remaining units go
    through a shuffle join, which avoids skew from hot keys.
    """
    head = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(lookup, head_bytes)
    )

    def sum_frequent_units(texts: list[bytes]) -> list:
        tokenized = tokenize(texts)
        units = tokenized.flatten()
        offsets = tokenized.offsets.to_numpy()
        positions = _lookup_positions(units, head.value.index)
        values = head.value.to_numpy()
        totals = [
            values[pos[pos >= 0]].sum() for pos in np.split(positions, offsets[1:-1])
        ]
        unmatched = np.flatnonzero(positions < 0)
        tail = pa.ListArray.from_arrays(
            np.searchsorted(unmatched, offsets), units.take(unmatched)
        )
        return [tokenized.value_lengths(), totals, tail]

    fields = f"n_units long, total double, rest array<{dict(lookup.dtypes)['unit']}>"
    head_totals = materialize(
        map_texts(docs, sum_frequent_units, fields).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    tail_totals = (
        head_totals.select("row", explode("rest").alias("unit"))
        .join(lookup, "unit")
        .groupBy("row")
        .agg(count("*").alias("n_joined"), F.sum("value").alias("joined"))
    )
    with_tail_size = head_totals.withColumn("n_rest", F.size("rest"))
    return with_tail_size.join(tail_totals, "row", "left").select(
        "doc",
        "n_units",
        (col("n_units") - col("n_rest") + zeroifnull("n_joined")).alias("n_found"),
        (col("total") + zeroifnull("joined")).alias("total"),
    )


def _collect_most_frequent(lookup: DataFrame, max_bytes: int) -> pd.Series:
    """Collect values by unit for the top frequency bands that fit entirely in ``max_bytes``."""
    band = floor(4 * log2("n"))
    entry_bytes = octet_length(col("unit").cast("string")) + _ENTRY_OVERHEAD
    bands = sorted(lookup.groupBy(band).agg(F.sum(entry_bytes)).collect(), reverse=True)
    running_bytes = accumulate(size for _, size in bands)
    top_bands = [
        band_id for (band_id, _), size in zip(bands, running_bytes) if size <= max_bytes
    ]
    head = lookup.where(band.isin(top_bands)).select("unit", "value").toArrow()
    return pd.Series(head["value"].to_numpy(), head["unit"].to_numpy())


def _value_counts(units: pa.Array) -> list:
    """Return the distinct units and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(units.type):
        return list(np.unique(units.to_numpy(), return_counts=True))
    return pc.value_counts(units).flatten()


def _lookup_positions(units: pa.Array, index: pd.Index) -> np.ndarray:
    """Return each unit's position in ``index``, or -1. Only distinct words become Python objects.

    A pandas index caches its hash table, whereas Arrow lookups would rebuild it on every call.
    """
    if pa.types.is_integer(units.type):
        return index.get_indexer(units.to_numpy())
    encoded = units.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return index.get_indexer(distinct)[encoded.indices.to_numpy()]
