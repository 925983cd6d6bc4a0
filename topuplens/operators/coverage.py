"""Read counts per offset and consumer group, derived from batch offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    shiftleft,
    shiftright,
    stack,
    when,
    zeroifnull,
)

from topuplens.functions.numbers import sum_money
from topuplens.operators.offsets import (
    FINE_BLOCK_BITS,
    GROUP_PARTITION,
    PARTITION,
    WINDOW_BLOCK_BITS,
)
from topuplens.operators.scaling import (
    broadcast_if_small,
    explode_salts,
    salt,
    with_running_aggregates,
)
from topuplens.workspace import materialize


def _find_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Return the offsets where the read count changes, with the delta in ``step``.

    Duplicate rows are ignored. Deltas cancel where one range ends and the next begins, so a
    healthy consumer produces only two boundaries per partition.
    """
    endpoints = stack(lit(2), "from_offset", lit(1), "until_offset", lit(-1))
    return (
        ranges.filter(col("until_offset") > col("from_offset"))
        .distinct()
        .select(*GROUP_PARTITION, endpoints.alias("boundary", "step"))
        .groupBy(*GROUP_PARTITION, "boundary")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )


def _build_coverage_intervals(boundaries: DataFrame) -> DataFrame:
    """Build the intervals between consecutive boundaries, each with its number of ``reads``."""
    cumulative = with_running_aggregates(
        boundaries,
        GROUP_PARTITION,
        order=["boundary"],
        block=shiftright("boundary", WINDOW_BLOCK_BITS),
        preceding={"from_offset": (F.max, "boundary"), "reads": (F.sum, "step")},
    )
    return (
        cumulative.withColumnRenamed("boundary", "until_offset")
        .filter(col("from_offset") < col("until_offset"))
        .drop("step")
    )


def find_gaps_and_overlaps(ranges: DataFrame) -> DataFrame:
    """Find the maximal offset ranges that a consumer group skipped or read more than once.

    Intervals are first merged within each offset block. Only those at a block edge, at most two
    per block, are then merged across the whole partition.
    """
    reads = col("reads")
    block_window = Window.partitionBy(*GROUP_PARTITION, "block").orderBy("from_offset")
    at_edge = (
        lag(reads).over(block_window).isNull() | lead(reads).over(block_window).isNull()
    )
    kind = when(reads == 0, "skipped").otherwise("repeated")
    faults = (
        _build_coverage_intervals(_find_range_boundaries(ranges))
        .withColumns({"kind": kind, "max_reads": reads, "at_edge": at_edge})
        .filter(reads != 1)
    )
    merged = _merge_adjacent_faults(faults).withColumn(
        "block", when(~col("at_edge"), col("block"))
    )
    return _merge_adjacent_faults(merged).select(
        *GROUP_PARTITION, "from_offset", "until_offset", "kind", "max_reads"
    )


def _merge_adjacent_faults(faults: DataFrame) -> DataFrame:
    """Merge contiguous fault intervals of the same kind within each block."""
    keys = [*GROUP_PARTITION, "block", "kind"]
    window = Window.partitionBy(*keys).orderBy("from_offset")
    return (
        faults.withColumn(
            "apart", lag("until_offset").over(window) < col("from_offset")
        )
        .withColumn("run", count_if("apart").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            F.max("max_reads").alias("max_reads"),
            bool_or("at_edge").alias("at_edge"),
        )
        .drop("run")
    )


def with_read_counts(
    orders: DataFrame, records: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return one row per order and ``group_id`` that read it, with its number of ``reads``.

    ``orders`` must come from ``records``. A null ``group_id`` is the exactly-once baseline.
    """
    offset = col("msg_offset")
    block_ranges = broadcast_if_small(
        materialize(_split_ranges_by_block(records, ranges))
    )
    return (
        orders.withColumn("fine_block", shiftright(offset, FINE_BLOCK_BITS))
        .join(block_ranges, [*PARTITION, "fine_block"])
        .filter((offset >= col("from_offset")) & (offset < col("until_offset")))
    )


def expand_periods_by_group(periods: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cross join consumer groups with periods by replicating the periods to each salt bucket."""
    groups = ranges.select("group_id", salt("group_id").alias("shard")).distinct()
    return groups.join(periods.withColumn("shard", explode_salts()), "shard").drop(
        "shard"
    )


def compute_replay_impact(
    orders: DataFrame, records: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Compare actual daily totals with what each group would get by summing every batch it read.

    ``orders`` must come from ``records``. One scan computes both the actual and per-group totals.
    """
    reads = col("reads")
    sums = materialize(
        with_read_counts(orders, records, ranges)
        .groupBy("group_id", "day", "reads")
        .agg(count("*").alias("orders"), sum_money("money").alias("amount"))
    )
    daily_totals = sums.filter(isnull("group_id")).selectExpr(
        "day", "orders AS total", "amount AS money"
    )
    return (
        expand_periods_by_group(daily_totals, ranges)
        .join(sums, ["group_id", "day"], "left")
        .groupBy("group_id", "day", "total", "money")
        .agg(
            zeroifnull(F.sum(col("orders") * reads)).alias("counted_total"),
            sum_money(col("amount") * reads).alias("counted_money"),
            (col("total") - zeroifnull(F.sum("orders"))).alias("missed"),
            F.sum(when(reads > 1, col("orders")).otherwise(0)).alias("replayed"),
        )
    )


def _split_ranges_by_block(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Split each group's consumed ranges at the end of every non-empty ``fine_block``.

    This turns the range join into an equi-join on bounded blocks, with no extra rows for very long
    ranges or offset gaps. A null ``group_id`` is the exactly-once baseline.
    """
    block = shiftright("msg_offset", FINE_BLOCK_BITS)
    blocks = records.select(
        *PARTITION,
        shiftleft(block, FINE_BLOCK_BITS).alias("from_offset"),
        shiftleft(block + 1, FINE_BLOCK_BITS).alias("until_offset"),
    ).distinct()
    split_points = blocks.join(
        ranges.select(*GROUP_PARTITION).distinct(), PARTITION
    ).select(
        *GROUP_PARTITION, col("until_offset").alias("boundary"), lit(0).alias("step")
    )
    return (
        _build_coverage_intervals(
            _find_range_boundaries(ranges).unionByName(split_points)
        )
        .filter(col("reads") > 0)
        .drop("block")
        .unionByName(blocks.withColumn("reads", lit(1)), allowMissingColumns=True)
        .withColumn("fine_block", shiftright(col("until_offset") - 1, FINE_BLOCK_BITS))
    )
