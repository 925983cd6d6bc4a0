"""Test shared helpers for tokenization, batching, sampling, file I/O and connected components."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.comparing import rows
from tests.llm import samples
from topuplens.llm import documents
from topuplens.llm.components import connected_components, find_component_roots
from topuplens.llm.files import list_files, publish_file
from topuplens.llm.words import (
    ALPHANUMERIC_TOKENIZER,
    WHITESPACE_TOKENIZER,
    ascii_lower,
)

ALL_SEPARATORS_TEXT = "Z".join(map(chr, range(0x250)))


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.just(ALL_SEPARATORS_TEXT)))
def test_arrow_tokenization_matches_reference_regexes(texts):
    encoded = [text.encode() for text in texts]
    lowered = map(samples.ascii_lower, texts)
    assert WHITESPACE_TOKENIZER.lowered(encoded).cast(
        pa.list_(pa.string())
    ).to_pylist() == [samples.split_on_whitespace(text) for text in lowered]
    assert ALPHANUMERIC_TOKENIZER.lowered(encoded).cast(
        pa.list_(pa.string())
    ).to_pylist() == [samples.split_alphanumeric_words(text) for text in texts]


def test_spark_tokenization_matches_reference_regexes(spark):
    docs = samples.make_documents_df(
        spark, enumerate([ALL_SEPARATORS_TEXT, *samples.EDGE_CASE_TEXTS])
    )
    text = col("text")
    actual = docs.select(
        text,
        WHITESPACE_TOKENIZER.of(text),
        ALPHANUMERIC_TOKENIZER.of(ascii_lower(text)),
    ).collect()
    for text, whitespace_tokens, alphanumeric_tokens in actual:
        assert whitespace_tokens == samples.split_on_whitespace(text)
        assert alphanumeric_tokens == samples.split_alphanumeric_words(text)


def test_chunking_preserves_whole_texts_and_order():
    texts = [
        b"x" * size
        for size in (0, 3 * documents.CHUNK_BYTES, *[900_000] * 7, *[1] * 20)
    ]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.binary())})
        for values in ([], texts)
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in documents.iter_text_chunks(batches, max_rows=8)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= documents.CHUNK_BYTES for chunk in chunks)
    assert max(map(len, chunks)) == 8


def test_fold_assignment_uses_crc32_of_doc_id(spark):
    ids = [None, -7, 2**40, *range(20)]
    docs = samples.make_documents_df(spark, [(doc_id,) for doc_id in ids])
    assert dict(docs.select("doc_id", documents.is_in_fold(4, 2)).collect()) == {
        doc_id: doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2
        for doc_id in ids
    }


def test_sample_is_capped_per_label_and_independent_of_row_order(spark):
    label = when(col("id") < 3, "rare").when(col("id") > 9, "hot")
    labelled_df = spark.range(5000).withColumn("label", label)
    sample = rows(documents.sample_per_label(labelled_df, "id", 40))
    assert sorted(row[0] for row in sample) == ["hot"] * 40 + ["rare"] * 3
    assert (
        rows(documents.sample_per_label(labelled_df.repartition(3), "id", 40)) == sample
    )


@pytest.mark.parametrize(
    ("filter_cells", "filtered"), [(2**20, True), (8, True), (2, False)]
)
def test_drops_only_rejected_rows_regardless_of_filter_saturation(
    spark, nothing_is_small, filter_cells, filtered
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_rows = samples.make_rows_with_edge_cases(
        f"good {n}" if n % 3 else "bad" for n in range(600)
    )
    docs = samples.make_documents_df(session, [*input_rows, (0, "good")])
    docs = docs.withColumns({"cell": lit("extra"), "bits": lit("extra")})
    rejected_keys = docs.filter("text = 'bad'").select(documents.doc_key(docs))
    result_df = documents.drop_documents(docs, rejected_keys, filter_cells)
    assert ("LeftSemi" in samples.get_physical_plan(result_df)) == filtered
    assert Counter(result_df.collect()) == Counter(
        row for row in docs.collect() if row.text != "bad"
    )


def test_publish_file_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(ConnectionError), publish_file(
        f"file:{tmp_path}", "a.bin"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert list_files(spark, tmp_path, "*").collect() == []
    for _ in range(2):
        with publish_file(f"file://{tmp_path}", "a.bin") as stream:
            stream.write(b"whole")
    assert rows(list_files(spark, tmp_path, "*")) == [(f"file:{tmp_path}/a.bin", 5)]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_component_root_is_smallest_node(edges):
    nodes, roots = find_component_roots(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == samples.reference_connected_components(
        sum(edges, ()), edges
    )


def test_connected_components_merges_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(-(2**63), n) for n in range(200, 400)]
    edges += [
        (rng.randrange(500, 700), rng.randrange(700, 900)) for _ in range(150)
    ] * 2
    edges_df = samples.table(spark, "left long, right long", edges)
    actual = dict(connected_components(edges_df, links_per_task=90).collect())
    assert actual == samples.reference_connected_components(sum(edges, ()), edges)
