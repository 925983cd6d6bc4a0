"""Summarize a batch of log records for the main job in a single pass."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from topuplens.functions.columns import built_once
from topuplens.operators.kpi import CUBE_KEYS, MEASURES, measure_sums
from topuplens.operators.notices import (
    POSITION_COLUMNS,
    RECHARGE_SERVICE,
    accepted,
    classify_records,
    is_order,
    is_rejected,
    filter_rejected,
)
from topuplens.operators.offsets import PARTITION, range_aggregates
from topuplens.workspace import cached


class BatchSummary(NamedTuple):
    """Order totals per minute and province, rejected records, and offset ranges per partition."""

    sums: DataFrame
    rejects: DataFrame
    ranges: DataFrame


@contextmanager
def digested(
    records: DataFrame, service: str = RECHARGE_SERVICE
) -> Iterator[BatchSummary]:
    """Parse ``records`` once and yield a :class:`BatchSummary`, cached until the context exits.

    All outputs come from one aggregation with grouping sets. Only its result is shuffled and
    cached and, apart from rejected records, its size does not grow with input volume.
    """
    group_cols = ["category", *_grouping_keys()]
    classified = classify_records(records, service=service).withColumns(
        _grouping_keys()
    )
    grouped = classified.groupingSets([group_cols, PARTITION], *group_cols, *PARTITION)
    with cached(
        grouped.agg(*measure_sums(classified), *range_aggregates())
    ) as aggregated:
        ranges = aggregated.filter(isnull("category"))
        yield BatchSummary(
            accepted(aggregated).select(*CUBE_KEYS, *MEASURES),
            filter_rejected(aggregated).select("reject.*", "reason"),
            ranges.select(*PARTITION, "from_offset", "until_offset", "records"),
        )


@built_once
def _grouping_keys() -> dict[str, Column]:
    """Return cube keys for orders, a per-record key for rejects, and null keys for the rest."""
    keys = {key: when(is_order(), col(key)) for key in CUBE_KEYS}
    return keys | {
        "reject": when(is_rejected(), struct(*POSITION_COLUMNS, "msg_value"))
    }
