"""Read counters and offsets from Redis, to migrate from a job that stored them there."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from topuplens.sources.tables import COUNTER_STORE

# Factory for a ``redis.Redis``-compatible client that decodes responses. Called on executors.
Connect = Callable[[], Any]

MAX_CONNECTIONS = 4


def redis_at(url: str) -> Connect:
    """Return a client factory. Requires the optional ``redis`` package, including on executors."""

    def connect():
        import redis

        return redis.Redis.from_url(url, decode_responses=True)

    return connect


def read_entries(spark: SparkSession, connect: Connect, pattern: str) -> DataFrame:
    """Read the entries of the hashes and sorted sets whose keys match a glob pattern.

    The driver lists only the keys (five per day per deployment). Executors fetch the fields.
    """
    with connect() as client:
        keys = [(key,) for key in set(client.scan_iter(match=pattern))]

    def fetch_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with connect() as client:
            for key in (key for batch in batches for key in batch["store_key"]):
                key_type = client.type(key)
                if key_type == "zset":
                    fields = {
                        name: f"{score:.17g}" for name, score in client.zscan_iter(key)
                    }
                else:
                    fields = dict(client.hscan_iter(key)) if key_type == "hash" else {}
                if fields:
                    yield pd.DataFrame(
                        [(key, name, value) for name, value in fields.items()]
                    )

    keys_df = spark.createDataFrame(keys, "store_key string").coalesce(MAX_CONNECTIONS)
    return keys_df.mapInPandas(fetch_entries, COUNTER_STORE.schema)
