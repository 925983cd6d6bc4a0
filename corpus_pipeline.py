"""From raw documents to a training mix: quality, language, near duplicates, benchmarks, mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``labels`` and ``benchmark`` tables. The first four
stages only filter ``docs`` and preserve all of its columns. No stage truncates long texts.
Identical rows are kept or dropped together until deduplication. Empty input yields empty output.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from topuplens.llm import decontamination, language_id, mixing, quality, simhash
from topuplens.llm.tables import read_table
from topuplens.session import session_builder
from topuplens.workspace import Location, ManagedDirectory, create_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score like those labelled bad, as well as null or blank texts.

    If ``docs`` lacks examples of either label, only texts with no words are dropped.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are not in one of the corpus languages.

    The model is trained on rows with a ``lang`` label and classifies every row by text alone.
    If no row is labelled, only texts with no letters are dropped.
    """
    return language_id.keep_languages(docs, language_id.fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of exact or near duplicates.

    Null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and blank texts never match and are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the word blocks for each output shard, with the ``doc_ids`` they come from.

    A null source is treated as a separate source. Null and blank texts are excluded.
    """
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).blocks


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    return run_stages(spark, sf_dir, create_work_dir(spark, "corpus").path)


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages, checkpointing to ``folder`` and resuming after the last completed stage.

    A stage is complete once its manifest ``NAME.json`` exists, recording its input, output and row
    count. Output from interrupted attempts is ignored. A manifest for a different input raises
    ``ValueError``, but changes to the contents of the tables in ``sf_dir`` are not detected.
    """
    root = Location(spark, folder)
    source = Location(spark, sf_dir).path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        manifest_file = root / f"{name}.json"
        if not manifest_file.exists():
            attempt_dir = ManagedDirectory(root, name)
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            row_count = spark.read.parquet(attempt_dir.path).count()
            manifest = {"input": source, "output": attempt_dir.name, "rows": row_count}
            manifest_file.publish_text(json.dumps(manifest))
        manifest = json.loads(manifest_file.read_text())
        if manifest["input"] != source:
            raise ValueError(
                f"{manifest_file.path} was made from {manifest['input']}, not from {source}"
            )
        source = manifest["output"]
        docs = spark.read.parquet((root / source).path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of input tables, as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the shards of the mix"
    )
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    folder = args.stages or create_work_dir(spark, "corpus").path
    mixing.write_shards(run_stages(spark, args.data, folder), args.output)


if __name__ == "__main__":
    main()
