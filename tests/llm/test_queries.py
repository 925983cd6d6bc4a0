"""Test the built-in corpus queries and the pipeline on sample and empty tables."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, lit

import corpus_pipeline
from tests.comparing import assert_results_equal
from tests.llm.samples import CLASHING_COLUMNS, split_alphanumeric_words
from topuplens.llm import queries, queries_sql
from topuplens.llm.__main__ import main
from topuplens.llm.license_notices import PHRASES
from topuplens.llm.tables import read_table

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")


def copy_tables(sample_dir, output_dir, transform):
    for name in TABLES:
        table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    return copy_tables(
        sample_dir, tmp_path_factory.mktemp("none"), lambda _, table: table[:0]
    )


@pytest.fixture(scope="module")
def untidy_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, adding duplicate rows with new IDs and a third of values nulled."""
    rng = random.Random(1)

    def add_duplicates(_, table):
        duplicates = [
            {name: rng.choice([value, value, None]) for name, value in row.items()}
            | {table.column_names[0]: 10**6 + index}
            for index, row in enumerate(table[:20].to_pylist() * 3)
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(duplicates, table.schema)])

    return copy_tables(sample_dir, tmp_path_factory.mktemp("untidy"), add_duplicates)


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "benchmark_contamination", "archive_revisits"]
)
def test_query_matches_reference_sql(spark, untidy_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{untidy_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_results_equal(getattr(queries, name)(spark, untidy_dir), expected)


def test_license_scan_locates_phrases_and_adds_template_labels(spark, untidy_dir):
    docs = read_table(spark, untidy_dir, "documents")
    results = queries.license_scan(spark, untidy_dir).join(docs, "doc_id").collect()
    for row in results:
        words = split_alphanumeric_words(row.text)
        labels_by_offset = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )
        assert {*labels_by_offset.values()} <= {*row.labels.split(",")}
        assert row.score >= 0.9 if row.labels else row.score == 0
    assert any(row.labels != row.base_labels for row in results)


def test_predicts_language_of_held_out_documents(spark, untidy_dir):
    docs = read_table(spark, untidy_dir, "documents")
    results = (
        queries.document_languages(spark, untidy_dir).join(docs, "doc_id").collect()
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in results
        if row.held_out and row.lang and row.text
    ]
    assert (
        len(results) == docs.count() and sum(is_correct) > 0.98 * len(is_correct) > 200
    )


def test_predicts_quality_of_held_out_documents(spark, untidy_dir):
    labels = read_table(spark, untidy_dir, "labels").filter("doc_id < 1000000")
    predictions_df = (
        queries.document_quality(spark, untidy_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    pass_rates = dict(predictions_df.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.95


def test_context_tree_has_low_bits_per_byte_on_held_out_documents(spark, untidy_dir):
    results = queries.language_model_scores(spark, untidy_dir).collect()
    assert len(results) == read_table(spark, untidy_dir, "documents").count()
    assert all(
        row.score < 0 and (row.held_out or row.n_known == row.n_tokens)
        for row in results
    )
    held_out_bits_per_byte = sorted(
        row.bits_per_byte for row in results if row.held_out
    )
    assert held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3


def test_cli_writes_one_row_per_document(spark, untidy_dir, tmp_path):
    main(["token_counts", "--data", untidy_dir, "--output", str(tmp_path / "counts")])
    output_df = spark.read.parquet(str(tmp_path / "counts")).select("doc_id")
    assert_results_equal(
        output_df, read_table(spark, untidy_dir, "documents").select("doc_id")
    )


@pytest.mark.parametrize("query", [*queries.ALL, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_each_pipeline_stage_drops_its_injected_rows(spark, sample_dir, tmp_path):
    docs, labels, benchmark = (
        read_table(spark, sample_dir, name) for name in TABLES[:3]
    )
    high_quality_df = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    first, second = high_quality_df.filter("n_chars > 8000").orderBy("doc_id").take(2)
    texts_by_stage = {
        "quality": [None, "", first.text.replace(" ", "### ")],
        "near_duplicates": [first.text, f"{first.text} End."],
        "decontamination": [f"{second.text[:2000]} {benchmark.first().text}"],
    }
    expected_drops = list(
        enumerate(
            (
                (stage, text)
                for stage in texts_by_stage
                for text in texts_by_stage[stage]
            ),
            10**6,
        )
    )
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, (_, text) in expected_drops
    ] + [first, first]
    docs = docs.union(spark.createDataFrame(injected_rows, docs.schema).coalesce(1))
    docs = docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))

    *filters, (_, mix) = corpus_pipeline.STAGES
    before = Counter(docs.collect())
    for name, stage in filters:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = Counter(docs.collect())
        assert after <= before and after.total() > 0.8 * before.total()
        dropped_ids = {row.doc_id for row in before - after if row.doc_id >= 10**6}
        assert dropped_ids == {
            doc_id
            for doc_id, (expected_stage, _) in expected_drops
            if expected_stage == name
        }
        before = after

    blocks = mix(spark, docs, sample_dir).collect()
    assert max(before.values()) == 1
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        row.doc_id for row in before
    }
    n_words = sum(len(row.text.split()) for row in before)
    assert sum(block.n_words for block in blocks) == pytest.approx(
        1.5 * n_words, abs=10
    )
