"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    greatest,
    lower,
    lpad,
    sha2,
    signum,
    size,
    sort_array,
    when,
)

from topuplens.llm import (
    context_tree,
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    mixing,
    quality,
    simhash,
    token_files,
    unigram,
    warc,
)
from topuplens.llm.documents import is_in_fold
from topuplens.llm.tables import read_table
from topuplens.workspace import materialize, create_work_dir


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's BPE tokens by writing flat token files and scanning them."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_work_dir(spark, "tokens").path
    return token_files.token_counts(docs, output_dir, token_files.Vocabulary.load())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to target weights and report the number of words used from each document."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).usage()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    report = decontamination.measure_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses found in each document by exact phrase or by notice template.

    ``score`` is the highest containment of a template or phrase, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    n_mentions = size("mentions").cast("long")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "n_words",
        n_mentions.alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        greatest(array_max("matches.containment"), signum(n_mentions)).alias("score"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "class_size",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_in_fold(4, 2)))
    return language_id.identify_languages(docs, model).select(
        "doc.doc_id",
        is_in_fold(4, 2, "doc.doc_id").alias("held_out"),
        "lang_pred",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` labels from training."""
    labels = read_table(spark, data_dir, "labels").filter(~is_in_fold(5, 0))
    return quality.compute_quality_scores(
        read_table(spark, data_dir, "documents"), labels
    ).select(
        "doc.doc_id",
        is_in_fold(5, 0, "doc.doc_id").alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_training = ~is_in_fold(7, 2)
    code_lengths = context_tree.compute_code_lengths(docs, is_training).dropDuplicates(
        ["doc"]
    )
    scores = unigram.compute_unigram_scores(docs, is_training).join(code_lengths, "doc")
    return scores.select(
        "doc.doc_id",
        is_in_fold(7, 2, "doc.doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10_probability").alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate them, and read back one row per record."""
    work_dir = create_work_dir(spark, "archives")
    captured_dir = (work_dir / "captured").path
    deduplicated_dir = (work_dir / "deduplicated").path
    warc.write_archives(read_table(spark, data_dir, "pages"), captured_dir)
    warc.deduplicate_archives(spark, captured_dir, deduplicated_dir)
    return warc.resolve_revisits(
        materialize(warc.read_headers(spark, deduplicated_dir))
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


ALL = (
    token_counts,
    source_mix,
    embedding_duplicates,
    benchmark_contamination,
    license_scan,
    simhash_duplicates,
    document_languages,
    document_quality,
    language_model_scores,
    archive_revisits,
)
