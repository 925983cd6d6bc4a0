"""Merge newly arrived orders into stored daily totals, restating the closed days they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftleft,
    when,
    zeroifnull,
)

from topuplens.functions.numbers import MONEY_SUM
from topuplens.operators.kpi import measure_sums
from topuplens.operators.notices import extract_archive_orders, extract_log_orders
from topuplens.operators.offsets import (
    PARTITION,
    WORD_BITS,
    offset_bitmask,
    offset_word_index,
    unread,
)
from topuplens.operators.scaling import skew_safe_join, repartition_if_few_splits
from topuplens.sinks.store import Store, Table, partition_by_day_prefix
from topuplens.workspace import materialize


def _merge_totals(rows: DataFrame) -> DataFrame:
    added = col("added")
    change_type = when(added == 0, "kept").when(added == col("total"), "inserted")
    return (
        rows.groupBy("day", "province_code")
        .agg(*measure_sums(rows), F.sum(added).alias("added"))
        .withColumn("change", change_type.otherwise("updated"))
    )


# `added` counts the orders merged after the archive load; `change` is their effect on the row.
DAY_TOTALS = Table(
    "day_totals",
    f"day string, province_code string, total bigint, success bigint, money {MONEY_SUM}, "
    "times_ms bigint, added bigint, change string",
    date=partition_by_day_prefix("day"),
    combine=_merge_totals,
)


def _merge_offset_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*PARTITION, "word").agg(bit_or("bits").alias("bits"))


# Exact bitmap of the merged records: one bit per offset, packed into 64-bit words.
MERGED_OFFSETS = Table(
    "merged_offsets",
    "topic string, partition_id bigint, word bigint, bits bigint",
    combine=_merge_offset_bitmaps,
)


def initialize_totals(store: Store, notices: DataFrame) -> None:
    """Initialize the daily totals from the archive, unless the table already exists."""
    if DAY_TOTALS.name not in store.snapshot().tables:
        with store.transaction() as transaction:
            transaction.add(
                DAY_TOTALS, extract_archive_orders(notices).withColumn("added", lit(0))
            )


def restate(store: Store, records: DataFrame) -> None:
    """Merge orders from log records into their daily totals. Other date partitions are untouched.

    Each merged record's offset is committed with the totals, so replaying a log is idempotent
    and a record that has not been merged yet is counted however low its offset is.
    Parsing starts at the bitmap word containing each partition's first new record.
    """
    word_index = offset_word_index("msg_offset")
    bitmask = offset_bitmask("msg_offset")
    join_keys = [*PARTITION, "word"]
    with store.transaction() as transaction:
        merged_bitmaps = transaction.read(MERGED_OFFSETS).withColumnRenamed(
            "bits", "merged"
        )
        incoming_bitmaps = _merge_offset_bitmaps(
            records.select(*PARTITION, word_index, bitmask.alias("bits"))
        )
        bitmaps = materialize(
            incoming_bitmaps.join(merged_bitmaps, join_keys, "left").withColumn(
                "bits", _unmerged_bits(col("bits"))
            )
        )

        first_new_word = F.min(when(col("bits") != 0, col("word")))
        start_offset = shiftleft(coalesce(first_new_word, F.max("word") + 1), WORD_BITS)
        start_offsets = materialize(
            bitmaps.groupBy(*PARTITION).agg(start_offset.alias("next_offset"))
        )
        is_reread = isnotnull("merged") & (
            col("word") >= offset_word_index("next_offset")
        )
        reread_bitmaps = (
            bitmaps.join(start_offsets, PARTITION)
            .filter(is_reread)
            .select(*join_keys, "merged")
        )

        orders = extract_log_orders(
            repartition_if_few_splits(unread(records, start_offsets))
        ).select("*", word_index)
        new_orders = skew_safe_join(
            orders, materialize(reread_bitmaps), join_keys, ["msg_offset"]
        ).filter(_unmerged_bits(bitmask) != 0)
        transaction.add_all(
            {
                DAY_TOTALS: new_orders.withColumn("added", lit(1)),
                MERGED_OFFSETS: bitmaps.filter("bits != 0"),
            }
        )


def _unmerged_bits(bits: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(zeroifnull("merged")))
