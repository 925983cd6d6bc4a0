"""Test source mixing against hand-computed targets and packed blocks against the input corpus."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, explode, lit, sequence

from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    split_on_whitespace,
    table,
    make_rows_with_edge_cases,
)
from topuplens.llm import mixing

BLOCK, SHARD = 8, 25


@pytest.fixture(scope="module")
def corpus():
    """Build rows whose words encode their doc ID and position. One document spans many blocks."""
    rng = random.Random(1)
    sizes = {
        "B": [30, 20],
        "a": [700, *[10] * 130],
        "b": [5] * 160,
        "é": [3],
        None: [21] * 7,
    }
    doc_specs = [(source, size) for source in sizes for size in sizes[source]]
    return [
        (
            doc_id,
            rng.choice([" ", "\n\t"]).join(f"W{doc_id}.{pos}" for pos in range(size)),
            None,
            source,
        )
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


def build_mix(docs, **options):
    weights = mixing.assign_cyclic_weights(docs)
    return mixing.mix_sources(
        docs, weights, block_words=BLOCK, shard_blocks=SHARD, **options
    )


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return build_mix(make_documents_df(spark, corpus))


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted(mix.blocks.collect())


def test_redistributes_unused_budget_of_capped_sources(mix):
    # Weights are 5, 2, 1, 5 and 2. The three small sources can supply only 400 of the 4500 words.
    targets = {"B": 100, "a": 4100 * 2 / 3, "b": 4100 / 3, "é": 6, None: 294}
    words_by_source = Counter()
    for row in mix.usage().collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_contain_contiguous_words_without_duplicates_per_epoch(corpus, blocks):
    words_by_epoch = defaultdict(list)
    for block in blocks:
        words = block.text.split(" ")
        assert len(words) == block.n_words == sum(block.doc_words)
        words_by_epoch[block.epoch] += words
        for doc_id, n_words in zip(block.doc_ids, block.doc_words, strict=True):
            _, text, _, source = corpus[doc_id]
            assert (
                " ".join(words[:n_words]) in " ".join(text.split())
                and source == block.source
            )
            words = words[n_words:]
    assert sorted(words_by_epoch[0]) == sorted(
        word for _, text, *_ in corpus for word in text.split()
    )
    assert len(set(words_by_epoch[1])) == len(words_by_epoch[1]) and set(
        words_by_epoch
    ) == {0, 1}
    assert max(Counter(b.source for b in blocks if b.n_words != BLOCK).values()) <= 2


def test_shards_are_full_with_shuffled_sources_and_blocks(blocks):
    assert [block[:2] for block in blocks] == [
        divmod(n, SHARD) for n in range(len(blocks))
    ]
    largest_source_blocks = [block for block in blocks if block.source == "a"]
    counts = Counter(block.shard for block in largest_source_blocks)
    assert len(counts) == blocks[-1].shard + 1 and len(set(counts.values())) > 3
    first_epoch, second_epoch = (
        [block.block for block in largest_source_blocks if block.epoch == n]
        for n in (0, 1)
    )
    assert (
        first_epoch != sorted(first_epoch)
        and second_epoch != first_epoch[: len(second_epoch)]
    )


def test_each_shard_is_written_as_one_file_in_slot_order(mix, blocks, tmp_path):
    mixing.write_shards(mix.blocks, tmp_path / "mix")
    [path] = (tmp_path / "mix" / "shard=1").glob("*.parquet")
    assert pq.read_table(path)["text"].to_pylist() == [
        b.text for b in blocks if b.shard == 1
    ]


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, corpus, blocks
):
    rerun_df = build_mix(make_documents_df(spark, corpus[::-1]).repartition(5)).blocks
    assert sorted(rerun_df.collect()) == blocks
    assert not any(
        operator in get_physical_plan(rerun_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_packs_edge_case_rows_and_skips_unweighted_sources(spark):
    input_rows = [
        (*row, None, "kept") for row in make_rows_with_edge_cases(["a b c", "d", "e f"])
    ]
    input_rows += [
        (90, "x y", None, "zero"),
        (91, "x y", None, "unlisted"),
        (92, None, None, "empty"),
    ]
    weights = table(
        spark, "source string, w int", [("kept", 1), ("zero", 0), ("empty", 9)]
    )
    weights = weights.withColumn("weight", col("w"))
    usage = (
        mixing.mix_sources(make_documents_df(spark, input_rows), weights, budget=9)
        .usage()
        .collect()
    )
    sizes = Counter()
    for doc_id, text, *_ in input_rows:
        sizes[doc_id] += len(split_on_whitespace(text))
    assert {row.doc_id: (row.size, row.taken) for row in usage} == {
        doc_id: (size, 0 if doc_id in (90, 91) else 2 * size)
        for doc_id, size in sizes.items()
    }


def test_permute_index_is_a_permutation_for_any_size(spark):
    sizes = spark.range(1, 70).toDF("size")
    indices = sizes.withColumn("index", explode(sequence(lit(0), col("size") - 1)))
    permuted_index = mixing.permute_index(col("index"), col("size"), lit(7))
    for size, permutation in (
        indices.groupBy("size").agg(collect_list(permuted_index)).collect()
    ):
        assert sorted(permutation) == list(range(size))
