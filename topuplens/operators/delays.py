"""Processing delay from a record's arrival to its first batch in each consumer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    unix_micros,
    when,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.functions.times import HOUR, floor_to_period
from topuplens.operators.coverage import expand_periods_by_group
from topuplens.operators.durations import nearest_rank_percentile, with_ranks
from topuplens.operators.offsets import (
    GROUP_PARTITION,
    PARTITION,
    WORD_BITS,
    offset_bitmask,
    offset_word_index,
)
from topuplens.operators.scaling import broadcast_if_small, skew_safe_join
from topuplens.workspace import materialize

_GROUP_HOUR = ["group_id", "arrival_hour"]
_PERCENTS = (50, 95)
# Each band (coarse histogram bin) spans about one second of delay.
_BAND_BITS = 10
_LEVELS = (*range(WORD_BITS, 63, 4), 63)


def compute_processing_delays(
    records: DataFrame, ranges: DataFrame, on_time_ms: int
) -> DataFrame:
    """Compute processed and on-time counts and delay statistics per group and arrival hour.

    Percentiles are exact. They are null if the group processed none of the hour's records.
    """
    hour = floor_to_period("broker_time", HOUR).alias("arrival_hour")
    micros = unix_micros("batch_time") - unix_micros("broker_time")
    delay = integer_divide(micros - pmod(micros, lit(1000)), 1000).alias("delay")
    delays = with_first_batch_time(records, ranges).select(
        "group_id", hour, delay, "msg_offset"
    )
    summaries = (
        with_ranks(
            _build_delay_histogram(delays, on_time_ms), _GROUP_HOUR, "min_ms", "count"
        )
        .groupBy(*_GROUP_HOUR)
        .agg(
            F.sum("count").alias("processed"),
            F.sum("on_time").alias("on_time"),
            *(nearest_rank_percentile("min_ms", percent) for percent in _PERCENTS),
            F.max("max_ms").alias("max_ms"),
        )
    )
    hourly_counts = records.groupBy(hour).agg(count("*").alias("records"))
    report = expand_periods_by_group(hourly_counts, ranges).join(
        summaries, _GROUP_HOUR, "left"
    )
    return report.fillna(0, ["processed", "on_time"])


def _build_delay_histogram(delays: DataFrame, on_time_ms: int) -> DataFrame:
    """Build a histogram with 1 ms bins in bands containing a percentile, else one bin per band.

    Scans ``delays`` twice so that the bin count scales with the time span, not the record count.
    """
    band_keys = [*_GROUP_HOUR, "band"]
    measures = [
        count("*").alias("count"),
        count_if(col("delay") <= on_time_ms).alias("on_time"),
        F.min("delay").alias("min_ms"),
        F.max("delay").alias("max_ms"),
    ]
    banded = delays.withColumn("band", shiftright("delay", _BAND_BITS))
    coarse_bins = materialize(banded.groupBy(*band_keys).agg(*measures))

    last_rank = col("last_rank")
    contains_percentile = lit(False)
    for percent in _PERCENTS:
        rank = integer_divide(col("samples") * percent + 99, 100)
        contains_percentile |= rank.between(last_rank - col("count") + 1, last_rank)
    ranked = with_ranks(coarse_bins, _GROUP_HOUR, "band", "count")
    target_bands = materialize(ranked.filter(contains_percentile).select(*band_keys))

    target_delays = skew_safe_join(
        banded, target_bands, band_keys, ["msg_offset"], "inner"
    )
    fine_bins = target_delays.groupBy(*band_keys, "delay").agg(*measures).drop("delay")
    return materialize(
        coarse_bins.join(target_bands, band_keys, "left_anti").unionByName(fine_bins)
    )


def with_first_batch_time(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per record and group that processed it, with the earliest ``batch_time``.

    Replays are deduplicated on the range side, so the joined records need no aggregation.
    """
    word_keys = [*PARTITION, "word"]
    arrival_cols = ["msg_offset", "broker_time"]
    indexed = records.select(*PARTITION, offset_word_index("msg_offset"), *arrival_cols)
    first_reads = materialize(
        _deduplicate_reads(
            _ranges_to_bitmasks(indexed.select(*word_keys).distinct(), ranges)
        )
    )
    # Duplicate records are adjacent in the sort order that the join already requires.
    word_window = Window.partitionBy(*word_keys).orderBy(*arrival_cols)
    same_offset, same_time = (
        lag(name).over(word_window).eqNullSafe(col(name)) for name in arrival_cols
    )
    return (
        indexed.withColumn("is_copy", same_offset & same_time)
        .filter(~col("is_copy"))
        .join(broadcast_if_small(first_reads), word_keys)
        .filter(col("bits").bitwiseAND(offset_bitmask("msg_offset")) != 0)
        .select(*GROUP_PARTITION, *arrival_cols, "batch_time")
    )


def _deduplicate_reads(read_masks: DataFrame) -> DataFrame:
    """Clear the ``bits`` already read by an earlier batch of the group and drop empty masks."""
    preceding_window = (
        Window.partitionBy(*GROUP_PARTITION, "word")
        .orderBy(asc_nulls_last("batch_time"), "bits")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unread_mask = bitwise_not(zeroifnull(bit_or("bits").over(preceding_window)))
    return read_masks.withColumn("bits", col("bits").bitwiseAND(unread_mask)).filter(
        col("bits") != 0
    )


def _ranges_to_bitmasks(words: DataFrame, ranges: DataFrame) -> DataFrame:
    """Convert ranges to bitmasks (``bits``) over the offset words that contain records.

    Each range is indexed at the finest grid level where it spans at most two cells. Each word looks
    up its cell at every level in use, so even very long ranges are never exploded into offsets.
    """
    range_start = col("from_offset")
    range_end = col("until_offset") - 1

    def cell_id(offset: Column, level: Column | int) -> Column:
        return call_function("shiftright", offset, lit(level))

    candidate_levels = [
        when(cell_id(range_end, bits) - cell_id(range_start, bits) <= 1, bits)
        for bits in _LEVELS
    ]
    level = col("level")
    indexed_ranges = materialize(
        ranges.filter(col("until_offset") > range_start)
        .groupBy(*GROUP_PARTITION, "from_offset", "until_offset")
        .agg(F.min("batch_time").alias("batch_time"))
        .withColumn("level", coalesce(*candidate_levels))
        .withColumn(
            "cell",
            explode(sequence(cell_id(range_start, level), cell_id(range_end, level))),
        )
    )
    used_levels = [
        bits for (bits,) in indexed_ranges.select("level").distinct().collect()
    ]
    word_start = shiftleft("word", WORD_BITS)
    word_end = word_start + (2**WORD_BITS - 1)
    probes = words.withColumn("level", explode(lit(used_levels).cast("array<int>")))
    probes = probes.withColumn("cell", cell_id(word_start, level))
    full_mask = lit(-1).cast("bigint")
    start_mask = call_function(
        "shiftleft",
        full_mask,
        (greatest(range_start, word_start) - word_start).cast("int"),
    )
    end_mask = call_function(
        "shiftrightunsigned",
        full_mask,
        (word_end - least(range_end, word_end)).cast("int"),
    )
    return (
        skew_safe_join(
            probes, indexed_ranges, [*PARTITION, "level", "cell"], ["word"], "inner"
        )
        .filter((range_start <= word_end) & (range_end >= word_start))
        .groupBy(
            *GROUP_PARTITION, "word", start_mask.bitwiseAND(end_mask).alias("bits")
        )
        .agg(F.min("batch_time").alias("batch_time"))
    )
