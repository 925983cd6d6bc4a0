"""Test context-tree weighting against its recursive definition and unigrams against raw counts."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    generate_prose,
    split_on_whitespace,
    make_rows_with_edge_cases,
)
from topuplens.llm import context_tree, unigram
from topuplens.llm.frequencies import MAX_BROADCAST_BYTES


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes reversed, bit) for each bit of a text."""
    data = (
        b"\xff" * depth
        + " ".join(split_on_whitespace(ascii_lower(text))).encode()
        + b"\xff"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bit


@cache
def weighted_probability(events):
    """Return the weighted probability of a node's (context, bit) pairs as an exact fraction."""
    estimate, bit_counts = Fraction(1), Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (
        estimate + math.prod(weighted_probability(tuple(c)) for c in children.values())
    ) / 2


def reference_code_length(text, training_rows, depth):
    trees = defaultdict(tuple)
    for _, training_text in training_rows:
        for prefix, *event in extract_bit_contexts(training_text, depth):
            trees[prefix] += (tuple(event),)
    return -sum(
        math.log2(
            weighted_probability((*trees[prefix], tuple(event)))
            / weighted_probability(trees[prefix])
        )
        for prefix, *event in extract_bit_contexts(text, depth)
    )


def flatten_sorted_scores(score_rows):
    """Sort and flatten numeric rows so they can be compared with ``pytest.approx``."""
    sorted_rows = sorted(
        (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in score_rows
    )
    return [value for row in sorted_rows for value in row]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return make_rows_with_edge_cases(
        generate_prose(rng, n, "ta ne tan") for n in (14, 5, 9, 20, 6)
    )


@pytest.mark.parametrize(("depth", "head_bytes"), [(4, 600), (2, MAX_BROADCAST_BYTES)])
def test_code_lengths_match_reference(spark, corpus, monkeypatch, depth, head_bytes):
    monkeypatch.setattr(context_tree, "GRAMS_PER_GROUP", 20)
    training_rows = [row for row in corpus if row[0] in (0, 1, 2, 5)]
    docs = make_documents_df(spark, corpus)
    is_training = col("doc_id").isin(0, 1, 2, 5)
    results = context_tree.compute_code_lengths(
        docs, is_training, depth, head_bytes
    ).collect()
    expected = [
        (
            doc_id,
            len(list(extract_bit_contexts(text, depth))) // 8,
            reference_code_length(text, training_rows, depth),
        )
        for doc_id, text in corpus
    ]
    actual = flatten_sorted_scores(
        (row.doc.doc_id, row.n_bytes, row.bits) for row in results
    )
    assert actual == pytest.approx(flatten_sorted_scores(expected), rel=1e-9)


def test_untrained_model_uses_eight_bits_per_byte_on_long_text(spark):
    text = generate_prose(random.Random(2), 500_000)
    [result] = context_tree.compute_code_lengths(
        make_documents_df(spark, [(1, text)]), lit(False)
    ).collect()
    assert result[1:] == pytest.approx((len(text) + 1, 8 * (len(text) + 1), 8))


@pytest.mark.parametrize(
    ("n_training", "head_bytes"),
    [(9, MAX_BROADCAST_BYTES), (9, 60), (0, MAX_BROADCAST_BYTES)],
)
def test_unigram_scores_match_reference_counts(spark, corpus, n_training, head_bytes):
    def tokenize(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    training_texts = [text for doc_id, text in corpus if doc_id in range(n_training)]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    expected = []
    for doc_id, text in corpus:
        token_freqs = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        expected.append(
            (
                doc_id,
                len(token_freqs),
                sum(map(bool, token_freqs)),
                counts.total(),
                score,
            )
        )
    docs = make_documents_df(spark, corpus)
    is_training = col("doc_id") < n_training
    results = unigram.compute_unigram_scores(docs, is_training, head_bytes).collect()
    actual = flatten_sorted_scores((doc.doc_id, *rest) for doc, *rest in results)
    assert actual == pytest.approx(flatten_sorted_scores(expected), rel=1e-9)
