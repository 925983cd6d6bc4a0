"""Write flat token files and compute per-document token counts.

A flat file contains only little-endian token ids, with an end-of-document id after each document.
It has no index, so :func:`scan_token_files` searches its blocks for that id in parallel. A prefix
scan then gives each block the number of preceding documents and the end offset of the last one,
which resolves documents that span multiple blocks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    substring_index,
    zeroifnull,
)

from topuplens.llm.documents import text_bytes, iter_text_chunks
from topuplens.llm.files import (
    list_files,
    create_output_folder,
    open_file,
    partition_file_name,
    publish_file,
)
from topuplens.operators.scaling import with_running_aggregates
from topuplens.workspace import materialize

BLOCK_TOKENS = 1024**2
BLOCKS_PER_TASK = 64
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer's regex engine fails on whitespace runs of about ten times this length.
MAX_SPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The end-of-document id is the highest rank plus one."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, by default ``DEFAULT_RANK_FILE`` in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"name a rank file, or set TOKENIZER_DIR for {DEFAULT_RANK_FILE}"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        return cls(ranks, pattern)

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_bytes(self) -> int:
        return 2 if self.end_id < 2**16 else 4


def token_counts(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write ``docs`` as token files and return each row's ``doc_id``, token count and location.

    Null and empty texts have 0 tokens. Duplicate rows and null ids are preserved. A long text may
    span any number of blocks. Extra columns are ignored, and empty input gives an empty result.
    """
    manifest = write_token_files(docs, folder, vocabulary)
    doc_spans = scan_token_files(
        docs.sparkSession, folder, vocabulary.end_id, vocabulary.id_bytes, block_tokens
    )
    counts = manifest.join(doc_spans, ["file", "ordinal"])
    return counts.select("doc_id", "n_tokens", "file", "ordinal", "start")


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Write one file per partition to a new folder and return ``doc_id``, ``file`` and ``ordinal``.

    Text never encodes to the end-of-document id. Whitespace runs are encoded in segments of at most
    ``MAX_SPACE_RUN`` characters. Each partition is sorted so that a retried task writes an
    identical file.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern
    end_token = np.array([vocabulary.end_id], f"<u{vocabulary.id_bytes}")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
        )
        name, n_written = partition_file_name("bin"), 0
        with publish_file(folder, name) as stream:
            for chunk in iter_text_chunks(batches):
                for text in chunk["text"].to_pylist():
                    for segment in _split_segments(text.decode(errors="replace")):
                        stream.write(
                            encoding.encode_to_numpy(segment)
                            .astype(end_token.dtype)
                            .tobytes()
                        )
                    stream.write(end_token.tobytes())
                ordinals = np.arange(n_written, n_written + len(chunk))
                n_written += len(chunk)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "file": [name] * len(chunk),
                        "ordinal": ordinals,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return materialize(
        sorted_texts.mapInArrow(
            write_partition, "doc_id long, file string, ordinal long"
        )
    )


def _split_segments(text: str) -> list[str]:
    space_runs = re.finditer(r"\s{2,}", text) if len(text) > MAX_SPACE_RUN else ()
    split_points = [
        pos for run in space_runs for pos in range(*run.span(), MAX_SPACE_RUN)[1:]
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def scan_token_files(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start`` and ``n_tokens`` for each document in a folder.

    ``ordinal`` is the document index and ``start`` the token offset, both zero-based per file.
    Counts exclude the end id. Tokens after a file's last end id form a document with ``terminated``
    set to false. Empty files have no documents, and a file truncated mid-id raises an error.
    """
    block_bytes = block_tokens * id_bytes

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                if block["length"] % id_bytes:
                    raise ValueError(f"{block['path']} ends inside a token id")
                with open_file(block["path"]) as stream:
                    data = stream.read_at(block_bytes, block["offset"])
                is_end = np.frombuffer(data, f"<u{id_bytes}") == end_id
                if block["offset"] + len(data) == block["length"] and not is_end[-1]:
                    is_end = np.append(is_end, True)
                end_offsets = np.flatnonzero(is_end) + block["offset"] // id_bytes
                yield batch.slice(row_index, 1).append_column(
                    "ends", pa.array([end_offsets])
                )

    files = list_files(spark, folder, pattern).filter("length > 0")
    block_offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    blocks = files.withColumn("offset", explode(block_offsets))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // BLOCKS_PER_TASK
    )
    scanned_blocks = blocks.repartition(n_partitions).mapInArrow(
        find_document_ends, "path string, length long, offset long, ends array<long>"
    )
    block_stats = {"n_ends": size("ends"), "last_end": array_max("ends")}
    indexed_blocks = with_running_aggregates(
        materialize(scanned_blocks).withColumns(block_stats),
        ["path"],
        order=["offset"],
        block=floor(col("offset") / (block_bytes * BLOCKS_PER_TASK)),
        preceding={
            "earlier_docs": (F.sum, "n_ends"),
            "earlier_end": (F.max, "last_end"),
        },
    )
    previous_end = coalesce(get("ends", col("place") - 1), "earlier_end", lit(-1))
    return indexed_blocks.select("*", posexplode("ends").alias("place", "end")).select(
        substring_index("path", "/", -1).alias("file"),
        (zeroifnull("earlier_docs") + col("place")).alias("ordinal"),
        (previous_end + 1).alias("start"),
        (col("end") - previous_end - 1).alias("n_tokens"),
        (col("end") * id_bytes < col("length")).alias("terminated"),
    )
