"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over their bytes.

A byte is predicted as eight binary decisions. A tree node represents a context of preceding bytes
plus the bit prefix of the current byte. Its Krichevsky-Trofimov estimate ``Pe`` is computed from
its zero and one counts, and its weighted probability is ``Pw = (Pe + product of the children's
Pw) / 2``, or ``Pe`` at the maximum depth. A bit's probability is the factor by which the root's
``Pw`` would change if that bit were added to the training data. It mixes the estimates of all
depths, each weighted by the posterior probability that the tree ends there.

The model is independent of training order and needs only *n-gram* counts. An n-gram is a byte plus
its context, packed into a long with the oldest byte most significant. The corpus is first reduced
to distinct n-grams. Subtrees below two bytes of context are weighted in parallel, and the top
levels are then computed from their sums. No node is pruned.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, log2, pmod, shiftright

from topuplens.llm.frequencies import MAX_BROADCAST_BYTES, count_units, sum_over_units
from topuplens.llm.words import WHITESPACE_TOKENIZER, offsets
from topuplens.workspace import materialize

DEPTH = 4
GRAMS_PER_GROUP = 50_000
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = b"\xff"
_TO_LOWER_AND_SPACE = bytes.maketrans(
    WHITESPACE_TOKENIZER.separators, b" " * len(WHITESPACE_TOKENIZER.separators)
).lower()
_SUBTREE_DEPTH = 2
_TWO_BYTES = 0xFFFF
_BITS = range(8)


def compute_code_lengths(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc``, ``n_bytes``, and code length in ``bits`` and ``bits_per_byte``.

    The model is trained on all rows where ``is_training`` is true, with ``depth`` bytes of context.
    Texts are normalized to ASCII-lowercased words joined by single spaces, plus an end marker, so
    null and empty texts have one byte. Duplicate training rows are each counted. With no training
    rows, a byte costs eight bits. Texts are never truncated. Other columns are ignored, and empty
    input gives empty output.

    Each subtree must fit in one task. It has at most ``alphabet ** (depth - 1)`` n-grams,
    regardless of corpus size or skew, which is why the depth is limited.
    """
    if not _SUBTREE_DEPTH <= depth <= DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {DEPTH}")
    tokenize = partial(_extract_ngrams, depth=depth)
    train_counts = count_units(
        docs.filter(is_training), tokenize, "long"
    ).withColumnRenamed("n", "trained")
    holdout_counts = count_units(
        docs.filter(~is_training.eqNullSafe(True)), tokenize, "long"
    )
    ngrams = holdout_counts.join(train_counts, "unit", "full").fillna(0)
    ngrams = materialize(ngrams.withColumn("n", col("n") + col("trained")))
    code_lengths = materialize(_compute_ngram_code_lengths(ngrams, depth))
    return sum_over_units(docs, tokenize, code_lengths, max_broadcast_bytes).select(
        "doc",
        col("n_units").alias("n_bytes"),
        col("total").alias("bits"),
        (col("total") / col("n_units")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: list[bytes], depth: int) -> pa.ListArray:
    """Return the n-gram ending at each byte of each text, read as overlapping big-endian longs."""
    padded = [BOUNDARY * 7 + _normalize_text(text) + BOUNDARY for text in texts]
    windows = [np.ndarray(len(text) - 7, ">i8", text, strides=1) for text in padded]
    ngrams = np.concatenate(windows, dtype=np.int64)
    ngrams &= _ngram_mask(depth)
    return pa.ListArray.from_arrays(
        offsets([len(window) for window in windows]), ngrams
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse whitespace, skipping the split that most texts don't need."""
    normalized = text.translate(_TO_LOWER_AND_SPACE).strip()
    return b" ".join(normalized.split()) if b"  " in normalized else normalized


def _compute_ngram_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Map (unit, n, trained) to (unit, n, value), where value is the last byte's cost in bits."""

    def compute_subtree_weights(rows: pa.Table) -> pa.Table:
        bit_probs, _, log_pw = _compute_node_weights(
            rows, None, range(depth, _SUBTREE_DEPTH - 1, -1)
        )
        return _append_list_columns(
            rows.drop_columns("group"), chance=bit_probs, log_pw=log_pw
        )

    def compute_top_weights(rows: pa.Table) -> pa.Table:
        child_log_pw = pc.list_flatten(rows["log_pw"]).to_numpy().reshape(-1, 8)
        local_prob, child_weight, _ = _compute_node_weights(
            rows, child_log_pw, range(_SUBTREE_DEPTH - 1, -1, -1)
        )
        return _append_list_columns(
            pa.table({"ending": rows["unit"]}), own=local_prob, passed_on=child_weight
        )

    context = shiftright("unit", 8).bitwiseAND(_TWO_BYTES)
    n_groups = ngrams.count() // GRAMS_PER_GROUP + 1
    subtrees = materialize(
        ngrams.withColumn("group", pmod(F.hash(context), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            compute_subtree_weights,
            "unit long, n long, trained long, chance array<double>, log_pw array<double>",
        )
    )
    # The top levels have one row per byte pair, so at most 65,536 rows.
    suffix = col("unit").bitwiseAND(_TWO_BYTES)
    log_pw = array(*(F.sum(col("log_pw")[bit]) for bit in _BITS))
    top_weights = (
        subtrees.groupBy(suffix.alias("unit"))
        .agg(F.sum("trained").alias("trained"), log_pw.alias("log_pw"))
        .groupBy()
        .applyInArrow(
            compute_top_weights,
            "ending long, own array<double>, passed_on array<double>",
        )
    )
    local_prob = col("own")
    child_weight = col("passed_on")
    child_prob = col("chance")
    code_length = -sum(
        log2(local_prob[bit] + child_weight[bit] * child_prob[bit]) for bit in _BITS
    )
    joined = subtrees.withColumn("ending", suffix).join(
        broadcast(materialize(top_weights)), "ending"
    )
    return joined.select("unit", "n", code_length.alias("value"))


def _compute_node_weights(
    rows: pa.Table, child_log_pw: np.ndarray | None, depths: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute node weights for ``depths``, deepest first. Arrays are indexed by n-gram and bit.

    A bit's probability is ``local_prob + child_weight * p``, where ``p`` comes from deeper nodes.
    Returns those two arrays and the log ``Pw`` of the last depth's nodes. The latter is stored at
    one n-gram per node and is 0 elsewhere, so summing over a parent's n-grams gives the log product
    over its children. ``child_log_pw`` is the same array one level deeper, or None at the leaves.
    """
    ngrams = rows["unit"].to_numpy()
    counts = rows["trained"].to_numpy()
    local_prob = np.zeros((8, len(ngrams)))
    child_weight = np.ones((8, len(ngrams)))
    log_pw = (
        np.zeros_like(local_prob) if child_log_pw is None else child_log_pw.T.copy()
    )
    for depth in depths:
        for bit in _BITS:
            path = (ngrams & _ngram_mask(depth)) >> (7 - bit)
            _, first_indices, nodes = np.unique(
                path >> 1, return_index=True, return_inverse=True
            )
            bit_counts = np.bincount(
                2 * nodes + (path & 1), counts, 2 * len(first_indices)
            ).reshape(-1, 2)
            estimates = (bit_counts + 0.5) / (bit_counts.sum(axis=1, keepdims=True) + 1)
            log_pe = _log_kt_probability(bit_counts)
            if child_log_pw is None and depth == depths[0]:
                node_log_pw = log_pe
                leaf_posterior = np.ones(len(first_indices))
            else:
                log_sum = np.logaddexp(log_pe, np.bincount(nodes, log_pw[bit]))
                node_log_pw = log_sum - math.log(2)
                leaf_posterior = np.exp(log_pe - log_sum)
            local_prob[bit] += leaf_posterior[nodes] * (
                estimates[nodes, path & 1] - local_prob[bit]
            )
            child_weight[bit] *= 1 - leaf_posterior[nodes]
            log_pw[bit] = 0
            log_pw[bit, first_indices] = node_log_pw
    return local_prob.T, child_weight.T, log_pw.T


def _log_kt_probability(bit_counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability for each pair of zero and one counts."""
    gamma_args = np.column_stack([bit_counts + 0.5, bit_counts.sum(axis=1) + 1])
    unique_args, inverse = np.unique(gamma_args, return_inverse=True)
    zeros_term, ones_term, total_term = np.array([math.lgamma(x) for x in unique_args])[
        inverse
    ].T
    return zeros_term + ones_term - total_term - 2 * math.lgamma(0.5)


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _append_list_columns(rows: pa.Table, **matrices: np.ndarray) -> pa.Table:
    list_offsets = offsets([8] * len(rows))
    for name, matrix in matrices.items():
        rows = rows.append_column(
            name, pa.ListArray.from_arrays(list_offsets, matrix.ravel())
        )
    return rows
