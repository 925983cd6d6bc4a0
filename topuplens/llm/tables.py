"""Read the corpus tables in a data directory, each stored as ``NAME.parquet``.

- ``documents``: doc_id, text, lang, source
- ``labels``: doc_id, quality (0 or 1), for a subset of documents
- ``benchmark``: item_id, text
- ``embeddings``: vec_id, embedding, label
- ``pages``: page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.workspace import Location

_MIN_TASK_BYTES = 1024**2
_ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning across cores if it is one file too small for Spark to split."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    file_size = location.size() if location.is_file() else 0
    n_partitions = min(
        file_size // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and file_size < _ROW_GROUP_BYTES
        else df
    )
