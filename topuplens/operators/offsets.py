"""Log offset ranges, consumer group positions and offset commits.

``positions`` are the resume offsets of one group: ``topic``, ``partition_id`` and ``next_offset``,
the first offset not yet read. A partition without one is read from its earliest record.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    nullif,
    octet_length,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    when,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.functions.numbers import offset_number
from topuplens.functions.times import floor_to_period
from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize

PARTITION = ["topic", "partition_id"]
GROUP_PARTITION = ["group_id", *PARTITION]
POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"

# Offsets are unique per partition, so a block of 2**bits offsets holds at most 2**bits records.
FINE_BLOCK_BITS = 10
WINDOW_BLOCK_BITS = 18
# A bitmap word is a long with one bit for each of 64 offsets.
WORD_BITS = 6

# Each filter term generates about 250 bytes of bytecode, and the JVM won't JIT-compile methods over
# 8000 bytes. Half of that is reserved for other operators that Spark fuses into the same method.
MAX_FILTER_TERMS = 16
MAX_FILTER_POSITIONS = 10_000


def offset_word_index(offset: str) -> Column:
    """Return the index of the bitmap ``word`` that contains the offset."""
    return shiftright(offset, WORD_BITS).alias("word")


def offset_bitmask(offset: str) -> Column:
    """Return a 64-bit mask with only this offset's bit set."""
    bit_index = col(offset).bitwiseAND(2**WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def value_bytes() -> Column:
    """Sum the message sizes in bytes, counting nulls as 0."""
    return zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes")


def range_aggregates() -> list[Column]:
    """Return aggregates for the minimum offset, the exclusive end offset and the record count."""
    return [
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("records"),
    ]


def offset_ranges(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute :func:`range_aggregates` by ``keys`` and partition."""
    return records.groupBy(*keys, *PARTITION).agg(*range_aggregates())


def ranges_by_batch(records: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Compute :func:`offset_ranges` per batch, batching records by arrival time."""
    return offset_ranges(
        records, floor_to_period("broker_time", batch_seconds).alias("batch_start")
    )


def get_table_positions(offsets: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's positions from a relational offset table."""
    return offsets.filter(col("group_id") == group).select(*PARTITION, "next_offset")


def committed_offsets(ranges: DataFrame, group: str) -> DataFrame:
    """Convert the :func:`offset_ranges` a group has consumed into relational offset table rows."""
    next_offset = col("until_offset").alias("next_offset")
    return ranges.select(*PARTITION, next_offset, lit(group).alias("group_id"))


def offset_hash_columns(group: str) -> list[Column]:
    """Return the ``hash_key`` and ``field_name`` under which a group stores a partition offset."""
    return [
        concat("topic", lit(f"-{group}")).alias("hash_key"),
        col("partition_id").cast("string").alias("field_name"),
    ]


def get_hash_positions(hashes: DataFrame, group: str) -> DataFrame:
    """Return a group's positions from hashes named ``TOPIC-GROUP``, ignoring malformed entries."""
    suffix = f"-{group}"
    partition_id = col("field_name").try_cast("bigint")
    return (
        hashes.filter(col("hash_key").endswith(suffix))
        .filter(partition_id.cast("string") == col("field_name"))
        .select(
            left("hash_key", length("hash_key") - len(suffix)).alias("topic"),
            partition_id.alias("partition_id"),
            offset_number(col("field_value")).alias("next_offset"),
        )
        .filter(isnotnull("next_offset"))
    )


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the static or streaming records at or after the positions.

    The positions become a pushdown filter, so the Parquet scan skips consumed records. If there are
    many, consecutive partitions share their minimum offset in the filter, and a join then applies
    the exact offsets.
    """
    offset = col("msg_offset")
    topic, partition_id = map(col, PARTITION)
    position_rows = positions.select(*PARTITION, "next_offset").take(
        MAX_FILTER_POSITIONS
    )
    partition_runs = _group_consecutive_partitions(position_rows)[:MAX_FILTER_TERMS]
    is_consumed = lit(False)
    for run in partition_runs:
        in_run = partition_id.between(run[0].partition_id, run[-1].partition_id)
        min_offset = min(position.next_offset for position in run)
        is_consumed |= in_run & (topic == run[0].topic) & (offset < min_offset)
    records = records.filter(~is_consumed)
    if len(position_rows) <= MAX_FILTER_TERMS:
        return records
    joined = skew_safe_join(records, positions, PARTITION, salt_by=["msg_offset"])
    return joined.filter(offset >= coalesce("next_offset", offset)).drop("next_offset")


def _group_consecutive_partitions(positions: list[Row]) -> list[list[Row]]:
    """Group positions into runs of consecutive partitions within a topic, longest first."""
    max_run_length = math.ceil(len(positions) / MAX_FILTER_TERMS)
    runs = groupby(
        enumerate(sorted(positions)),
        lambda item: (
            item[0] // max_run_length,
            item[1].topic,
            item[1].partition_id - item[0],
        ),
    )
    return sorted(
        ([position for _, position in run] for _, run in runs), key=len, reverse=True
    )


def backlog_ranges(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``stored_offset`` and the unread offset range for each log partition."""
    return (
        offset_ranges(records)
        .join(positions, PARTITION, "left")
        .select(
            *PARTITION,
            col("next_offset").alias("stored_offset"),
            greatest("from_offset", "next_offset").alias("begin_offset"),
            col("until_offset").alias("end_offset"),
        )
    )


def compute_starting_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return where a job would start now, its backlog, and how many offsets expired unread."""
    begin_offset = col("begin_offset")
    zero = lit(0)
    return backlog_ranges(records, positions).select(
        "*",
        greatest(col("end_offset") - begin_offset, zero).alias("backlog_offsets"),
        greatest(begin_offset - col("stored_offset"), zero).alias("expired_offsets"),
    )


def with_batch_no(records: DataFrame, backlog: DataFrame) -> DataFrame:
    """Keep the records within materialized :func:`backlog_ranges`, and add ``batch_no``.

    Each batch spans ``batch_offsets`` offsets.
    """
    offset = col("msg_offset")
    begin_offset = col("begin_offset")
    return (
        skew_safe_join(records, backlog, PARTITION, salt_by=["msg_offset"])
        .filter((offset >= begin_offset) & (offset < col("end_offset")))
        .withColumn(
            "batch_no", integer_divide(offset - begin_offset, col("batch_offsets"))
        )
    )


def plan_catch_up_batches(
    records: DataFrame, positions: DataFrame, batch_offsets: int
) -> DataFrame:
    """Cut the unread records into batches of at most ``batch_offsets`` offsets per partition."""
    backlog = backlog_ranges(records, positions).withColumn(
        "batch_offsets", lit(batch_offsets)
    )
    from_offset = col("begin_offset") + col("batch_no") * batch_offsets
    until_offset = least(from_offset + batch_offsets, "end_offset")
    return (
        with_batch_no(records, materialize(backlog))
        .groupBy(
            *PARTITION,
            "batch_no",
            from_offset.alias("from_offset"),
            until_offset.alias("until_offset"),
        )
        .agg(count("*").alias("records"), value_bytes())
    )


def validate_hash_offsets(hashes: DataFrame, records: DataFrame) -> DataFrame:
    """Decode ``TOPIC-GROUP`` offset hashes, and validate each position against the log's ranges.

    Topics and groups may both contain hyphens, so a key resolves to the longest matching topic.
    """
    entry_keys = ["hash_key", "field_name"]
    log_ranges = materialize(offset_ranges(records))
    topics = log_ranges.select(
        "topic", length("topic").alias("topic_length")
    ).distinct()
    key_prefix = call_function("substring_index", "hash_key", lit("-"), "hyphen_no")
    candidates = hashes.withColumn(
        "hyphen_no", explode(sequence(lit(1), size(split("hash_key", "-"))))
    ).withColumn("topic", nullif(key_prefix, "hash_key"))
    decoded = (
        skew_safe_join(candidates, topics, ["topic"], salt_by=entry_keys)
        .groupBy(*entry_keys, "field_value")
        .agg(F.max("topic_length").alias("topic_length"))
        .select(
            *entry_keys,
            left("hash_key", "topic_length").alias("topic"),
            substr("hash_key", col("topic_length") + 2).alias("group_id"),
            offset_number(col("field_name")).alias("partition_id"),
            offset_number(col("field_value")).alias("next_offset"),
        )
    )
    next_offset = col("next_offset")
    state = (
        when(isnull("partition_id") | next_offset.isNull(), "unreadable")
        .when(isnull("records"), "unknown_partition")
        .when(next_offset < col("from_offset"), "expired")
        .when(next_offset > col("until_offset"), "ahead")
        .otherwise("valid")
    )
    joined = skew_safe_join(decoded, log_ranges, PARTITION, salt_by=entry_keys)
    return joined.select(*decoded.columns, state.alias("state"))


def offset_changes(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the offset table after upserting processed ranges, with each row's change type.

    The latest batch is used, even if it rewinds the offset. Ties go to the highest offset.
    """
    latest = F.max(struct("batch_time", "until_offset")).alias("latest")
    commits = ranges.groupBy(*GROUP_PARTITION).agg(latest)
    stored = offsets.withColumnRenamed("next_offset", "previous_offset")
    change_type = (
        when(isnull("latest"), "kept")
        .when(isnull("previous_offset"), "inserted")
        .otherwise("replaced")
    )
    return stored.join(commits, GROUP_PARTITION, "full").select(
        *GROUP_PARTITION,
        coalesce("latest.until_offset", "previous_offset").alias("next_offset"),
        "previous_offset",
        col("latest.batch_time").alias("committed_at"),
        change_type.alias("change"),
    )
