"""Test the parts of the Kafka and Redis connectors that do not need a running server."""

import json
import sqlite3
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    add_table_file,
    make_dataframe,
    make_message,
    to_naive_utc,
    make_log_record,
)
from tests.comparing import assert_results_equal, rows
from topuplens.operators.offsets import POSITIONS_SCHEMA
from topuplens.sinks.keyvalue import publish_entries
from topuplens.sources.keyvalue import read_entries
from topuplens.sources.logs import FileLog, KafkaLog
from topuplens.sources.tables import TOPIC_LOG
from topuplens.streaming import kpi_job
from topuplens.streaming.drills import FaultInjectingStore


class FileBackedRedis:
    """Fake of the ``redis.Redis`` commands the connector uses. Tasks share its SQLite file."""

    def __init__(self, path):
        self._db = sqlite3.connect(path, timeout=60)
        self._db.execute(
            "CREATE TABLE IF NOT EXISTS entries (key, field, kind, value, PRIMARY KEY (key, field))"
        )

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        self._db.close()

    def pipeline(self, transaction):
        return self

    def execute(self):
        self._db.commit()

    def hset(self, key, field, value):
        self._db.execute(
            "REPLACE INTO entries VALUES (?, ?, 'hash', ?)", (key, field, value)
        )

    def zadd(self, key, scores):
        for member_score in scores.items():
            self._db.execute(
                "REPLACE INTO entries VALUES (?, ?, 'zset', ?)", (key, *member_score)
            )

    def scan_iter(self, match):
        keys = self._db.execute("SELECT key FROM entries WHERE key GLOB ?", (match,))
        return [key for (key,) in keys]

    def type(self, key):
        return self._db.execute(
            "SELECT kind FROM entries WHERE key = ?", (key,)
        ).fetchone()[0]

    def hscan_iter(self, key):
        return self._db.execute(
            "SELECT field, value FROM entries WHERE key = ?", (key,)
        )

    zscan_iter = hscan_iter


def test_redis_matches_store_when_batch_is_published_twice(
    spark, store, provinces, tmp_path
):
    connect = partial(FileBackedRedis, tmp_path / "server.db")
    for offset, code in enumerate(["100", "200"]):
        log_dir = add_table_file(
            tmp_path,
            TOPIC_LOG,
            [make_log_record(offset, make_message(provinceCode=code))],
        )

    def start_job(target_store):
        publish = partial(publish_entries, connect=connect)
        source = FileLog(log_dir, files_per_batch=1)
        return kpi_job.start_kpi_job(
            source, target_store, provinces, interval_seconds=0, publish=publish
        )

    FaultInjectingStore(store, 2, after_commit=False).run(start_job)
    start_job(store).drain()

    assert_results_equal(
        read_entries(spark, connect, "kpi:*"), kpi_job.read_counter_entries(store)
    )
    assert rows(read_entries(spark, connect, "*-kpi-main")) == [
        ("notices-kpi-main", "0", "2")
    ]
    with connect() as client:
        assert dict(client.hscan_iter("kpi:20240228"))["total"] == "2"
        assert client.type("kpi:20240228:success:z") == "zset"


def test_offsets_are_published_after_counters_and_never_decrease(
    spark, store, provinces, tmp_path
):
    connect = partial(FileBackedRedis, tmp_path / "server.db")

    def process_offsets(*offsets, fail_counter_publish=False):
        def publish(entries):
            if fail_counter_publish and entries.first().store_key.startswith("kpi:"):
                raise ConnectionError("counters refused")
            publish_entries(entries, connect)

        source = FileLog(
            add_table_file(
                tmp_path,
                TOPIC_LOG,
                [make_log_record(n, make_message()) for n in offsets],
            )
        )
        kpi_job.start_kpi_job(
            source, store, provinces, interval_seconds=0, publish=publish
        ).drain()

    process_offsets(8, 9)
    process_offsets(3)
    with pytest.raises(StreamingQueryException, match="counters refused"):
        process_offsets(20, fail_counter_publish=True)
    assert_results_equal(
        read_entries(spark, connect, "kpi:*"), kpi_job.read_counter_entries(store)
    )
    assert rows(read_entries(spark, connect, "*-kpi-main")) == [
        ("notices-kpi-main", "0", "10")
    ]


def test_infers_kafka_partitions_from_stored_offsets_when_available(spark):
    stored_offsets = spark.createDataFrame([("notices", 1, 7)], POSITIONS_SCHEMA)

    def get_starting_offsets(*topics):
        return KafkaLog("broker:9092", topics).options(stored_offsets)[
            "startingOffsets"
        ]

    assert get_starting_offsets("resend") == "earliest"
    assert json.loads(get_starting_offsets("notices")) == {"notices": {"0": -2, "1": 7}}
    with pytest.raises(ValueError, match="partitions of resend"):
        get_starting_offsets("notices", "resend")


def test_kafka_resumes_from_stored_offsets_and_defaults_to_earliest(spark):
    stored_offsets = [("notices", 1, 2**40), ("notices", 9, 5), ("retired", 0, 5)]
    source = KafkaLog(
        "broker:9092", ["notices", "resend"], {"notices": 2, "resend": 1}, 6000
    )
    options = source.options(spark.createDataFrame(stored_offsets, POSITIONS_SCHEMA))
    assert json.loads(options["startingOffsets"]) == {
        "notices": {"0": -2, "1": 2**40},
        "resend": {"0": -2},
    }
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "notices,resend",
        "6000",
    )


def test_converts_kafka_rows_to_log_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, "é".encode(), "notices", 3, 7, NOON)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    log_df = KafkaLog.as_log(kafka_df)
    assert log_df.dtypes == make_dataframe(spark, TOPIC_LOG, []).dtypes
    assert rows(log_df) == [("notices", 3, 7, to_naive_utc(NOON), None, "é")]
