"""Language-independent text statistics for document quality classification."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topuplens.llm.documents import map_texts

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "prose_mark_share": _PROSE_PUNCTUATION,
    "outcry_share": "!?",
    "symbol_share": set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?"),
    "space_share": string.whitespace,
}
_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(code) in chars for code in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    int,
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    "distinct_word_share",
    "distinct_trigram_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_line_share",
    "finished_line_share",
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and the ``FEATURES`` vector per row. Texts with no words get a null vector."""
    return map_texts(
        docs, lambda texts: [compute_batch_features(texts)], "features array<float>"
    )


def compute_batch_features(texts: list[bytes]) -> pa.ListArray:
    """Return the ``FEATURES`` vector for each UTF-8 text, or null if it has no words."""
    return pa.array(map(_compute_features, texts), pa.list_(pa.float32()))


def _compute_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    trigrams = set(zip(words, words[1:], words[2:]))
    return [
        *(
            _CHARACTER_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        len(trigrams) / (len(words) - 2) if trigrams else 1.0,
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(b".") for line in lines) / len(lines),
    ]
