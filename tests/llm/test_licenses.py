"""Test the filtered join against a brute-force comparison of every block with every template."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.samples import (
    split_alphanumeric_words,
    make_documents_df,
    generate_prose,
    make_rows_with_edge_cases,
)
from topuplens.llm.license_notices import TEMPLATES
from topuplens.llm.licenses import block_stride, scan_licenses


def brute_force_license_scan(text, templates, phrases, threshold):
    words = split_alphanumeric_words(text)
    matches = []
    for label, template in templates:
        stride = block_stride(len(template.split()))
        template_bigrams = set(pairwise(template.split()))
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride]
            if (
                containment := len(template_bigrams & set(pairwise(block)))
                / len(template_bigrams)
            ) >= threshold:
                matches.append((start, start + len(block), label, containment))
    mentions = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), tuple(sorted(mentions)), tuple(sorted(matches))


@pytest.mark.parametrize("threshold", [0.6, 0.9, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(5)]

    def generate_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (n + 2) for n in range(5)], k=n_words)
        )

    templates = [(f"t{size}", generate_text(size)) for size in (2, 3, 5, 5, 9, 14, 30)]
    templates.append(("unseen", "w0 w1 w2 w3 never"))
    phrases = [("twice", "w0 w0"), ("odd", "one")]
    docs = make_rows_with_edge_cases(
        ["W0 w0, w0", "w0", "w0 x w0", *(generate_text(n) for n in range(1, 200, 9))]
    )
    results = scan_licenses(
        make_documents_df(spark, docs), templates, phrases, threshold
    ).collect()
    assert Counter(
        (doc.doc_id, n, tuple(mentions), tuple(matches))
        for doc, n, mentions, matches in results
    ) == Counter(
        (doc_id, *brute_force_license_scan(text, templates, phrases, threshold))
        for doc_id, text in docs
    )
    assert len({match.label for row in results for match in row.matches}) > 2


def test_detects_exact_and_reworded_notices_at_any_offset(spark):
    rng = random.Random(2)
    notices = [*TEMPLATES, ("mit", TEMPLATES[1][1].replace("person", "human being"))]
    texts = [
        f"{generate_prose(rng, rng.randrange(1, 99))}\n{text} {generate_prose(rng, 20)}"
        for _, text in notices
    ]
    texts[0] = f"{generate_prose(rng, 300_000)} {texts[0]}"
    texts.append("Under the table at MIT lay a license. All had reserved their rights.")
    results = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [{match.label for match in row.matches} for row in results] == [
        *({label} for label, _ in notices),
        set(),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, []), templates=[("blank", "...")])
