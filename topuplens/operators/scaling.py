"""Joins and running aggregates that stay parallel under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from topuplens.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
SALTS = 32
ROWS_PER_SALT = 100_000
# Any key beyond this limit holds at most 1/50,000 of the rows, and is joined without salting.
MAX_HOT_KEYS = 50_000

# Output column -> (F.sum, F.min or F.max, input column).
Aggregates = Mapping[str, tuple[Callable[[str], Column], str]]


def repartition_if_few_splits(records: DataFrame) -> DataFrame:
    """Repartition a log to parallelize parsing if it has far fewer input splits than cores.

    A large log is returned unchanged. ``records`` should be a plain scan or a micro-batch.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() * 2 > parallelism:
        return records
    return records.repartition(parallelism, "msg_offset")


def is_small(table: DataFrame, max_rows: int | None = None) -> bool:
    """Count a stored or materialized table, and return whether it is small enough to broadcast."""
    return table.count() <= (max_rows or MAX_BROADCAST_ROWS)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if is_small(table) else table


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a table with few rows per join key.

    The table is counted, so it should be stored or materialized. If it is small it is broadcast.
    Otherwise ``rows`` is scanned once more to find its hot keys. Only those are salted, by the
    ``salt_by`` columns, with the number of salts scaled to each key's row count. A stream can't be
    scanned in advance, so all of its keys are salted uniformly.
    """
    join_keys = list(join_keys)
    if is_small(table, max_broadcast_rows):
        return rows.join(broadcast(table), join_keys, how)
    if rows.isStreaming:
        salted = rows.withColumn("_salt", salt(*salt_by))
        replicated = table.withColumn("_salt", explode_salts())
        return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
    salt_counts = rows.groupBy(*join_keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_parts")
    )
    top_keys = (
        salt_counts.filter("_parts > 1").orderBy(desc("_parts")).limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_keys))
    num_salts = coalesce("_parts", lit(1))
    salted = rows.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(F.hash(*salt_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = table.join(hot_keys, join_keys, "left").withColumn("_salt", all_salts)
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def salt(*columns: str) -> Column:
    """Hash ``columns`` to one of ``SALTS`` values, so the salt is stable across task retries."""
    return pmod(F.hash(*columns), lit(SALTS))


def explode_salts() -> Column:
    """Replicate each row once for every value of :func:`salt`."""
    return explode(sequence(lit(0), lit(SALTS - 1)))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, no group has to fit in one task.

    Null keys form groups too. ``rows`` is read twice.
    """
    keyed = rows.withColumn("_group", struct(*keys))
    return keyed.join(keyed.groupBy("_group").agg(*totals), "_group").drop("_group")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[Column | str],
    block: Column,
    preceding: Aggregates,
    overall: Aggregates | None = None,
) -> DataFrame:
    """Add running aggregates over groups that may be too large for one task.

    Each row gets the ``preceding`` aggregates of the rows before it in its group (null for the
    first row), the ``overall`` aggregates of the whole group, and the column ``block``.

    ``block`` must be non-decreasing in ``order``, and must split a group into blocks of bounded
    size. One window runs inside each block, and another over one summary row per block.
    """
    overall = overall or {}
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy("_cell").orderBy(*order).rowsBetween(*preceding_frame)
    )
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in keys))
    preceding_blocks = group_window.orderBy("_cell.block").rowsBetween(*preceding_frame)

    block_aggs = []
    cross_block_aggs = []
    running_aggs = []
    for name, (agg_func, column) in preceding.items():
        block_aggs.append(agg_func(column).alias(name))
        cross_block_aggs.append(agg_func(name).over(preceding_blocks).alias(f"_{name}"))
        in_block_agg = agg_func(column).over(preceding_rows)
        running_aggs.append(
            _merge_partial_aggregates(agg_func, in_block_agg, col(f"_{name}")).alias(
                name
            )
        )
    for name, (agg_func, column) in overall.items():
        block_aggs.append(agg_func(column).alias(name))
        cross_block_aggs.append(agg_func(name).over(group_window).alias(name))

    keyed = rows.withColumn("block", block).withColumn("_cell", struct(*keys, "block"))
    block_summaries = (
        keyed.groupBy("_cell").agg(*block_aggs).select("_cell", *cross_block_aggs)
    )
    return keyed.join(block_summaries, "_cell").select(
        *rows.columns, "block", *overall, *running_aggs
    )


def _merge_partial_aggregates(
    agg_func: Callable[[str], Column], left: Column, right: Column
) -> Column:
    """Combine two partial results of an aggregate function, either of which may be null."""
    if agg_func is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_func](left, right)
