"""Test Bradley-Terry strengths against ground truth and the threshold against exact quantiles."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_prose,
    table,
    make_rows_with_edge_cases,
)
from topuplens.llm import quality
from topuplens.llm.text_features import FEATURES, extract_text_features

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:5]} " * 80,
)


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus in which every fourth text is corrupted."""
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randrange(30, 300)) for _ in range(320)]
    return [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]


def test_extracts_features_from_short_text(spark):
    [(_, values)] = extract_text_features(
        make_documents_df(spark, [(1, "Go 4 it!\n\nab ab.\nab ab.")])
    ).collect()
    assert dict(zip(FEATURES, values, strict=True)) == pytest.approx(
        {
            "upper_case_share": 1 / 23,
            "digit_share": 1 / 23,
            "prose_mark_share": 2 / 23,
            "outcry_share": 1 / 23,
            "symbol_share": 0,
            "space_share": 7 / 23,
            "log_words": math.log(7),
            "log_bytes_per_word": math.log(23 / 7),
            "log_words_per_line": math.log(7 / 3),
            "distinct_word_share": 5 / 7,
            "distinct_trigram_share": 1,
            "top_word_share": 2 / 7,
            "doubled_word_share": 0,
            "distinct_line_share": 14 / 20,
            "finished_line_share": 2 / 3,
        }
    )


def test_strengths_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(2)
    values = rng.random((300, len(FEATURES)))
    true_strengths = 4 * values[:, 0] - 6 * np.abs(values[:, 1] - 0.5)
    pairs = rng.integers(300, size=(15_000, 2))
    swap_mask = rng.random(len(pairs)) > 1 / (
        1 + np.exp(true_strengths[pairs[:, 1]] - true_strengths[pairs[:, 0]])
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]

    schema = "doc_id long, features array<float>"
    features = spark.createDataFrame(enumerate(values.tolist()), schema)
    ranker = quality.fit_ranker(
        features, table(spark, "winner long, loser long", pairs)
    )
    _, fitted_strengths = np.array(
        sorted(features.select("doc_id", ranker.strength("features")).collect())
    ).T
    assert np.std(fitted_strengths - true_strengths) < 0.2 * np.std(true_strengths)


def test_rejects_unlabelled_low_quality_text_and_handles_edge_cases(spark, corpus):
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    label_rows += [label_rows[0], (1, 0), (300, None), (None, 1), (999, 0), (500, 1)]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, " \n"),
        corpus[5],
        (None, corpus[5][1]),
        (5, corpus[4][1]),
    ]
    results = quality.compute_quality_scores(
        make_documents_df(spark, corpus + edge_cases), labels(spark, label_rows)
    ).collect()

    expected = Counter((n, n % 4 > 0) for n, _ in corpus)
    expected.update(
        [(500, False), (501, False), (502, False), (5, True), (None, True), (5, False)]
    )
    assert Counter((row.doc.doc_id, row.accepted) for row in results) == expected
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in results
    )
    assert [row.score for row in results if row.strength is None] == [0.0] * 3


def test_reject_share_applies_to_whole_corpus(spark, corpus):
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(60)])
    results = quality.compute_quality_scores(
        make_documents_df(spark, corpus), labels_df, reject_share=0.6
    ).collect()
    accepted = [row.accepted for row in sorted(results, key=lambda row: row.strength)]
    assert accepted == sorted(accepted)
    assert accepted.count(False) == pytest.approx(0.6 * len(corpus), abs=3)


def test_filter_keeps_accepted_rows_without_shuffle(spark, corpus):
    docs = make_documents_df(
        spark, make_rows_with_edge_cases(text for _, text in corpus)
    )
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(60)])
    accepted = (
        quality.compute_quality_scores(docs, labels_df, reject_share=0.6)
        .filter("accepted")
        .collect()
    )
    filtered_df = quality.drop_low_quality(docs, labels_df, reject_share=0.6)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc.doc_id for row in accepted
    )


def test_single_class_labels_drop_only_texts_without_words(spark):
    valid_rows = [(1, "!!! !!!"), (2, "Fine."), (3, "long " * 500_000)]
    docs = make_documents_df(spark, [*valid_rows, (4, None)])
    filtered_df = quality.drop_low_quality(docs, labels(spark, [(2, 1)]))
    assert filtered_df.collect() == make_documents_df(spark, valid_rows).collect()
