"""Baseline unigram language model with add-one smoothing over the full corpus vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from topuplens.llm.frequencies import MAX_BROADCAST_BYTES, count_units, sum_over_units
from topuplens.llm.words import WHITESPACE_TOKENIZER
from topuplens.workspace import materialize


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` per row.

    The model is trained on rows where ``is_training`` is true. A text's tokens are its
    ASCII-lowercased words plus an end token, so null and empty texts have one token. Training rows
    are not deduplicated. With no training rows, all tokens are out of vocabulary and score 0.
    """
    train_docs = docs.filter(is_training)
    word_counts = count_units(train_docs, WHITESPACE_TOKENIZER.lowered, "binary")
    log_counts = materialize(word_counts.withColumn("value", log10(col("n") + 1)))
    n_words, n_distinct = log_counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    n_end_tokens = train_docs.count()
    end_in_vocab = int(n_end_tokens > 0)
    log_total = math.log10(n_words + n_end_tokens + n_distinct + end_in_vocab + 1)

    n_tokens = col("n_units") + 1
    return sum_over_units(
        docs, WHITESPACE_TOKENIZER.lowered, log_counts, max_broadcast_bytes
    ).select(
        "doc",
        n_tokens.alias("n_tokens"),
        (col("n_found") + end_in_vocab).alias("n_known"),
        lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (col("total") + math.log10(n_end_tokens + 1) - n_tokens * log_total).alias(
            "log10_probability"
        ),
    )
