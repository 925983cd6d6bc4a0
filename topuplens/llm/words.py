"""Whitespace and alphanumeric tokenizers, for Spark columns and for text batches within a task."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def offsets(lengths) -> np.ndarray:
    """Convert lengths to Arrow offsets: the start of each element, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def group_by_parent_index(
    values: pa.Array, parent_indices: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent. ``parent_indices`` must be non-decreasing."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(parent_indices, minlength=n_parents)), values
    )


@dataclass(frozen=True)
class Tokenizer:
    """Splits text into words on ASCII ``separators``, which must include the space character."""

    separators: bytes

    def of(self, text: Column) -> Column:
        """Split a text column into words, preserving case. Null text gives an empty array."""
        # List each separator: Java uses a lookup table for characters, but tests ranges in turn.
        escaped = "".join(rf"\x{code:02X}" for code in self.separators)
        return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{escaped}]+"), 0)

    def lowered(self, texts: list[bytes]) -> pa.ListArray:
        """Split each UTF-8 text into words, lowercasing A-Z only."""
        table = bytes.maketrans(self.separators, b" " * len(self.separators)).lower()
        joined = b" ".join([*texts, b""]).translate(table)
        is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        buffers = [offsets(ends - starts), joined.translate(None, b" ")]
        words = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        list_offsets = np.searchsorted(
            starts, offsets([len(text) + 1 for text in texts])
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), words)


# Splits on ASCII whitespace.
WHITESPACE_TOKENIZER = Tokenizer(whitespace.encode())
# Splits on any non-alphanumeric ASCII character.
ALPHANUMERIC_TOKENIZER = Tokenizer(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
