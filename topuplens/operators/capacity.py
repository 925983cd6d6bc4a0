"""Partition load, consumer lag and throughput, and retention planning for the message log."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    negative,
    octet_length,
    shiftright,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from topuplens.functions.numbers import safe_divide
from topuplens.functions.times import HOUR, floor_to_period
from topuplens.operators.offsets import (
    GROUP_PARTITION,
    PARTITION,
    WINDOW_BLOCK_BITS,
    WORD_BITS,
    validate_hash_offsets,
    offset_bitmask,
    offset_ranges,
    offset_word_index,
    range_aggregates,
    value_bytes,
)
from topuplens.operators.scaling import (
    broadcast_if_small,
    skew_safe_join,
    with_running_aggregates,
)
from topuplens.workspace import materialize

_LAST_BIT = 2**WORD_BITS - 1


def _most_frequent(column: str) -> Column:
    """Return (negated count, value) for the value with the most ``records``, the lowest on ties."""
    return F.min(struct(negative("records").alias("negated"), column))


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's volume, missing offsets, peak second and most frequent key."""
    volume = (
        records.groupBy(*PARTITION, unix_seconds("broker_time").alias("second"))
        .agg(
            count("*").alias("records"),
            value_bytes(),
            F.min("msg_offset").alias("lowest"),
            F.max("msg_offset").alias("highest"),
        )
        .groupBy(*PARTITION)
        .agg(
            F.sum("records").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            (F.max("highest") - F.min("lowest") + 1 - F.sum("records")).alias(
                "missing_offsets"
            ),
            _most_frequent("second").alias("peak"),
        )
    )
    top_keys = (
        records.filter(isnotnull("msg_key"))
        .groupBy(*PARTITION, "msg_key")
        .agg(count("*").alias("records"))
        .groupBy(*PARTITION)
        .agg(_most_frequent("msg_key").alias("top"))
    )
    return volume.join(top_keys, PARTITION, "left").select(
        *PARTITION,
        "records",
        "value_bytes",
        safe_divide(
            "records", F.sum("records").over(Window.partitionBy("topic"))
        ).alias("topic_share"),
        "missing_offsets",
        timestamp_seconds("peak.second").alias("peak_second"),
        negative("peak.negated").alias("peak_records"),
        col("top.msg_key").alias("top_key"),
        zeroifnull(negative("top.negated")).alias("top_key_records"),
    )


def _aggregate_offset_segments(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate records into segments split at committed offsets, keyed by start ``position``.

    A block with no committed offset is a single segment. In other blocks, a bitmask marks the
    committed offsets in each 64-offset word. Records in a word share a segment if they have the
    same number of committed offsets at or before them.
    """

    def block_index(offset_col: str) -> Column:
        return shiftright(offset_col, WINDOW_BLOCK_BITS).alias("block")

    commit_mask = bit_or(offset_bitmask("next_offset")).alias("stands")
    words = offsets.groupBy(
        *PARTITION, block_index("next_offset"), offset_word_index("next_offset")
    )
    words = materialize(words.agg(commit_mask))
    split_blocks = words.select(
        *PARTITION, "block", lit(True).alias("divided")
    ).distinct()
    shift = (_LAST_BIT - col("msg_offset").bitwiseAND(_LAST_BIT)).cast("int")
    segment_index = bit_count(call_function("shiftleft", "stands", shift))
    return (
        records.select("*", block_index("msg_offset"), offset_word_index("msg_offset"))
        .join(broadcast_if_small(split_blocks), [*PARTITION, "block"], "left")
        .join(broadcast_if_small(words), [*PARTITION, "block", "word"], "left")
        .groupBy(*PARTITION, "block", when(col("divided"), col("word")), segment_index)
        .agg(*range_aggregates(), F.min("broker_time").alias("oldest"))
        .withColumnRenamed("from_offset", "position")
        .select(*PARTITION, "position", "until_offset", "records", "oldest")
    )


def compute_consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the offset lag, unread count and oldest unread timestamp per committed offset.

    To avoid joining records to consumer groups, records are pre-aggregated into short segments.
    One running aggregation from the end of each partition then covers all groups.
    """
    segments = materialize(_aggregate_offset_segments(offsets, records))
    positions = offsets.select(*GROUP_PARTITION, col("next_offset").alias("position"))
    cumulative = with_running_aggregates(
        segments.unionByName(positions, allowMissingColumns=True),
        PARTITION,
        order=[desc("position"), asc_nulls_first("group_id")],
        block=-shiftright("position", WINDOW_BLOCK_BITS),
        preceding={"unread": (F.sum, "records"), "oldest_unread": (F.min, "oldest")},
        overall={"end_offset": (F.max, "until_offset")},
    )
    return cumulative.filter(isnotnull("group_id")).select(
        *GROUP_PARTITION,
        col("position").alias("next_offset"),
        "end_offset",
        (col("end_offset") - col("position")).alias("offset_lag"),
        zeroifnull("unread").alias("unread"),
        "oldest_unread",
    )


def compute_consumer_throughput(ranges: DataFrame) -> DataFrame:
    """Count batches and consumed offsets per consumer group and hour, ignoring duplicate rows.

    ``widest_range`` is the largest single-partition range in a batch, which a rate limit caps.
    """
    range_size = col("until_offset") - col("from_offset")
    offsets = col("offsets")
    batches = (
        ranges.distinct()
        .withColumn("offsets", greatest(range_size, lit(0)))
        .groupBy("group_id", "batch_time")
        .agg(F.sum(offsets).alias("offsets"), F.max(offsets).alias("widest_range"))
    )
    return batches.groupBy(
        "group_id", floor_to_period("batch_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("batches"),
        count_if(offsets == 0).alias("empty_batches"),
        F.sum(offsets).alias("offsets"),
        F.max(offsets).alias("largest_batch"),
        F.max("widest_range").alias("widest_range"),
    )


def _union_consumer_offsets(
    offsets: DataFrame, hashes: DataFrame, records: DataFrame
) -> DataFrame:
    """Union both offset stores. Hash entries with a malformed field name get a null partition."""
    decoded = validate_hash_offsets(hashes, records)
    is_valid_field = col("partition_id").cast("string") == col("field_name")
    hash_offsets = decoded.withColumn(
        "partition_id", when(is_valid_field, col("partition_id"))
    )
    columns = [*GROUP_PARTITION, "next_offset"]
    return offsets.select(*columns, lit(False).alias("in_hash")).union(
        hash_offsets.select(*columns, lit(True))
    )


def plan_retention(
    offsets: DataFrame,
    hashes: DataFrame,
    records: DataFrame,
    read_all: Collection[str] = (),
) -> DataFrame:
    """Count the records and bytes per partition that all groups have read and can be deleted.

    A group subscribes to each topic for which it has an entry in ``offsets`` or ``hashes``. Groups
    in ``read_all`` subscribe to all topics if they have any entry. A subscriber with a missing or
    invalid offset would start at the earliest record, so the entire partition is retained.

    ``keep_from`` is the resume offset of ``slowest_group``, with ties broken by group name. If a
    topic has no subscribers, both are null and nothing can be deleted.
    """
    consumer_offsets = materialize(_union_consumer_offsets(offsets, hashes, records))
    log_ranges = materialize(offset_ranges(records))
    consumer_keys = ["group_id", "in_hash"]
    all_topics = log_ranges.agg(collect_set("topic")).scalar()
    topics = when(col("group_id").isin(*read_all), all_topics).otherwise(array("topic"))
    subscriptions = (
        consumer_offsets.withColumn("topics", topics)
        .select(*consumer_keys, explode("topics").alias("topic"))
        .distinct()
    )
    resume_offset = coalesce("next_offset", "from_offset").alias("keep_from")
    slowest = F.min(struct(resume_offset, "group_id"))
    cutoffs = (
        skew_safe_join(subscriptions, log_ranges, ["topic"], consumer_keys, "inner")
        .join(consumer_offsets, [*consumer_keys, *PARTITION], "left")
        .groupBy(*PARTITION)
        .agg(
            slowest["group_id"].alias("slowest_group"),
            slowest["keep_from"].alias("keep_from"),
        )
    )
    is_droppable = col("msg_offset") < col("keep_from")
    droppable_bytes = F.sum(when(is_droppable, octet_length("msg_value")))
    return (
        skew_safe_join(records, materialize(cutoffs), PARTITION, salt_by=["msg_offset"])
        .groupBy(*PARTITION, "slowest_group", "keep_from")
        .agg(
            count("*").alias("records"),
            value_bytes(),
            count_if(is_droppable).alias("droppable_records"),
            zeroifnull(droppable_bytes).alias("droppable_bytes"),
        )
    )
