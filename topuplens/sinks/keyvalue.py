"""Publish counters and offsets to the Redis server that dashboards read."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, Row

from topuplens.operators.counters import RANKING_SUFFIX
from topuplens.sources.keyvalue import MAX_CONNECTIONS, Connect

_COMMANDS_PER_REQUEST = 1000


def publish_entries(entries: DataFrame, connect: Connect) -> None:
    """Write ranking entries to Redis sorted sets and all other entries to hashes.

    Values are set rather than incremented, so task and batch retries are idempotent.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with connect() as client:
            for chunk in batched(rows, _COMMANDS_PER_REQUEST):
                pipeline = client.pipeline(transaction=False)
                for key, field, value in chunk:
                    if key.endswith(RANKING_SUFFIX):
                        pipeline.zadd(key, {field: float(value)})
                    else:
                        pipeline.hset(key, field, value)
                pipeline.execute()

    columns = ["store_key", "field_name", "field_value"]
    entries.select(*columns).repartition(
        MAX_CONNECTIONS, *columns[:2]
    ).foreachPartition(write_partition)
