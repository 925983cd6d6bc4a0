"""Test SimHash against a reference implementation and the trie join against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    generate_prose,
    reference_connected_components,
    split_on_whitespace,
    table,
    make_rows_with_edge_cases,
)
from topuplens.llm import hamming_trie, simhash


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(values, max_bits):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_bits
    }


def generate_clustered_values(seed, count):
    """Generate clusters by flipping a few bits at a time, from 0, 2**64 - 1 and random values."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(values) < count:
        bits = rng.sample(range(rng.choice([6, 64])), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    return set(values)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 5])
def test_trie_traversal_yields_each_near_pair_exactly_once(max_bits, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    values = sorted(generate_clustered_values(max_bits, 700))
    pairs = [
        (values[a], values[b])
        for left, right in hamming_trie._iter_near_pairs(
            [np.array(values, np.uint64)], 0, max_bits
        )
        for a, b in zip(left, right)
    ]
    assert sorted(pairs) == sorted(brute_force_near_pairs(values, max_bits))


def test_splitting_oversized_nodes_preserves_connected_components(spark):
    values = generate_clustered_values(1, 150) | {
        value >> 11 for value in generate_clustered_values(2, 150)
    }
    session = spark.newSession()
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    signed_df = table(
        session, "bits long", [((value + 2**63) % 2**64 - 2**63,) for value in values]
    )
    edges = hamming_trie.find_hamming_edges(
        signed_df.select("bits"), 2, node_values=60
    ).collect()
    edges = [(left % 2**64, right % 2**64) for left, right in edges]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, brute_force_near_pairs(values, 2))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    base = generate_prose(rng, 900)
    texts = [
        base,
        generate_prose(rng, 40),
        "a b c d",
        "two words",
        base.upper(),
        "same " * 70_000,
    ]
    return make_rows_with_edge_cases(
        [
            *texts,
            *(f"{base} {generate_prose(rng, n)}" for n in range(1, 25)),
            *[base] * 20,
        ]
    )


def assert_matches_brute_force(spark, corpus):
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    roots = reference_connected_components(
        fingerprints, brute_force_near_pairs(set(fingerprints), 2)
    )
    assert len(set(roots.values())) < len(roots)
    expected = Counter()
    for (doc_id, _), fingerprint in zip(corpus, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other in zip(corpus, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        expected[
            doc_id, fingerprint, min(set(member_ids) - {None}), len(member_ids)
        ] += 1
    results = simhash.cluster_near_duplicates(
        make_documents_df(spark, corpus)
    ).collect()
    assert (
        Counter(
            (doc.doc_id, bits % 2**64, canonical.doc_id, size)
            for doc, bits, canonical, size in results
        )
        == expected
    )


def test_clusters_match_brute_force(spark, corpus):
    assert_matches_brute_force(spark, corpus)


def test_clusters_match_brute_force_above_broadcast_limit(
    spark, corpus, nothing_is_small
):
    assert_matches_brute_force(spark, corpus)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    input_rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (None, "c"),
        (8, ""),
        (9, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, input_rows))
    assert Counter(deduplicated_df.collect()) == Counter(
        make_documents_df(spark, [input_rows[0], *input_rows[4:6]]).collect()
    )


def test_drops_duplicates_above_broadcast_limit(spark, nothing_is_small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = make_documents_df(
        session, [*((n // 2, "same text") for n in range(40)), (None, "other")]
    )
    results = simhash.drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in results) == Counter(
        [(0, "same text"), (None, "other")]
    )
