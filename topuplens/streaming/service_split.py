"""Write the combined log partitioned by service and arrival date.

Commits go through Spark's built-in file sink, so any batch or streaming Spark job can read a
service's records by filtering on the ``service`` and ``arrival_date`` partition columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from topuplens.functions.columns import pushdown_barrier
from topuplens.functions.messages import parse_json_fields, is_complete_object
from topuplens.functions.times import to_utc_date
from topuplens.operators.notices import JSON_FIELDS
from topuplens.operators.offsets import value_bytes
from topuplens.sources.tables import TOPIC_LOG
from topuplens.streaming.runner import format_trigger_interval

_SCHEMA = f"{TOPIC_LOG.schema}, service_name string, service string, arrival_date date"


def build_service_dir_name(service_name: Column) -> Column:
    """Sanitize a service name into a readable directory name that is valid on any file system.

    A hash suffix distinguishes names that differ only in case, spaces or other unsafe characters.
    """
    sanitized = regexp_replace(substring(service_name, 1, 48), "[^A-Za-z0-9]", "_")
    dir_name = concat(sanitized, lit("-"), F.hex(xxhash64(service_name)))
    return coalesce(dir_name, lit("none"))


def start_service_split(
    records: DataFrame, output_dir: str, interval_seconds: float | None = None
) -> StreamingQuery:
    """Write each record exactly once. Without an interval, process the available data and stop."""
    json_field = JSON_FIELDS["service_name"]
    parsed = col("parsed")
    parse_expr = pushdown_barrier(
        parse_json_fields(col("msg_value"), [json_field]).alias("parsed")
    )
    writer = (
        records.select("*", parse_expr)
        .select(
            *records.columns,
            when(is_complete_object(parsed), parsed[json_field]).alias("service_name"),
        )
        .withColumn("service", build_service_dir_name(col("service_name")))
        .withColumn("arrival_date", to_utc_date("broker_time"))
        .writeStream.format("parquet")
        .partitionBy("service", "arrival_date")
    )
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=format_trigger_interval(interval_seconds)
        )
    return writer.start(
        f"{output_dir}/logs", checkpointLocation=f"{output_dir}/checkpoint"
    )


def read_split_logs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all committed records, with their ``service_name``."""
    return spark.read.schema(_SCHEMA).parquet(f"{output_dir}/logs")


def read_service_log(
    spark: SparkSession, output_dir: str, service_name: str | None
) -> DataFrame:
    """Read one service's records (``None`` for those without one), pruning all other partitions."""
    name = lit(service_name).cast("string")
    matches_service = (col("service") == build_service_dir_name(name)) & col(
        "service_name"
    ).eqNullSafe(name)
    return read_split_logs(spark, output_dir).filter(matches_service)


def get_split_sizes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the record and byte counts per service and arrival date."""
    return (
        read_split_logs(spark, output_dir)
        .groupBy("service_name", "arrival_date")
        .agg(count("*").alias("records"), value_bytes())
    )
