"""Test winnowing against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    split_alphanumeric_words,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    table,
    make_rows_with_edge_cases,
)
from topuplens.llm.decontamination import measure_contamination, drop_contaminated


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force_contamination(text, items, window):
    words = split_alphanumeric_words(text)
    covered = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_alphanumeric_words(item)
        n = min(window, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                covered.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(covered)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def assert_matches_brute_force(spark, docs, items, window, gram):
    actual = Counter()
    report = measure_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), window, gram
    )
    for row in report.collect():
        covered = tuple(i for span in row.spans for i in range(*span))
        assert row.n_hit == len(covered)
        actual[row.doc.doc_id, row.n_words, covered, tuple(row.item_ids)] += 1
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in docs
    )


def generate_repetitive_text(rng, n_words):
    """Use a tiny vocabulary so k-grams repeat, hashes tie and most matches don't fill a window."""
    return "".join(
        rng.choice("aAbc") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 2), (4, 9)])
def test_contamination_matches_brute_force(spark, window, gram):
    rng = random.Random(window)
    items = [
        (n, generate_repetitive_text(rng, size))
        for n, size in enumerate([4, 7, 9, 10, 11, 60, 60, 60], 5)
    ]
    items += [items[0], (1, None), (2, "?!"), (3, "École"), (4, "k"), (None, "z " * 12)]
    texts = [
        f"{generate_repetitive_text(rng, 9)}{item} {generate_repetitive_text(rng, n % 3)}"
        for n, (_, item) in enumerate(items)
    ]
    texts += [generate_repetitive_text(rng, 300) for _ in range(12)] + [
        "z " * 9,
        "z " * 40,
    ]
    assert_matches_brute_force(
        spark, make_rows_with_edge_cases(texts), items, window, gram
    )


def test_salted_join_matches_brute_force_on_skewed_data(spark, nothing_is_small):
    rng = random.Random(1)
    items = list(enumerate(generate_prose(rng, 30) for _ in range(3)))
    texts = [f"{generate_prose(rng, n)} {items[0][1]}" for n in range(1, 15)]
    assert_matches_brute_force(spark, make_rows_with_edge_cases(texts), items, 10, 5)


def test_match_at_end_of_long_text_drops_only_that_row(spark):
    rng = random.Random(2)
    item = generate_prose(rng, 10)
    long_text = generate_prose(rng, 300_000)
    docs = make_documents_df(
        spark, [(1, f"{long_text} {item.upper()}"), (1, "clean"), (2, None)]
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(0, item)]))
    assert sorted(clean_df.collect()) == sorted(
        docs.filter("length(text) < 9 or doc_id = 2").collect()
    )


def test_empty_benchmark_reports_no_contamination_and_uses_no_python_udfs(spark):
    report = measure_contamination(
        make_documents_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
    )
    assert [row[1:] for row in report.collect()] == [(3, 0, [], [])]
    assert not any(
        operator in get_physical_plan(report)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
