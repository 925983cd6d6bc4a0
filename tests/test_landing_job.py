"""Tests that the landing job commits rows and offsets atomically to a store or SQL database."""

import sqlite3
from contextlib import closing
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import add_table_file, make_dataframe, make_log_record
from tests.comparing import rows, drain_and_count_input_rows, run_sql
from topuplens.plans import streams
from topuplens.sinks.relational import Database
from topuplens.sinks.store import UNDATED
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import STORED_OFFSETS, TOPIC_LOG
from topuplens.streaming import consumer, drills, landing_job
from topuplens.streaming.cuts import BatchChunker
from topuplens.streaming.drills import FaultInjectingStore, landing_drill
from topuplens.workspace import settings_unless_set

# Synthetic edge-case values that a parser or lossy writer would alter.
VALUES = [None, "", " \n", "{cut", "same", "same", "é\x01😀", "x" * 100_000]


@pytest.fixture
def numbered(spark):
    """Return a log for one topic partition where each message value is its offset, 0 to 5."""
    return make_dataframe(
        spark, TOPIC_LOG, [make_log_record(n, str(n)) for n in range(6)]
    )


def test_landing_preserves_raw_values_and_other_group_offsets(spark, store, tmp_path):
    offsets = [("notices", 0, 1, "other"), ("notices", 0, 1, "raw-loader")]
    landing_job.import_landing_state(
        store, make_dataframe(spark, STORED_OFFSETS, offsets)
    )
    log = [
        make_log_record(n, value) for n, value in enumerate(["read before", *VALUES])
    ]
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
    for _ in range(2):
        landing_job.start_landing_job(source, store, interval_seconds=0).drain()

    landed_rows = rows(
        store.read(landing_job.VALUES).select("msg_offset", "msg_value", "n")
    )
    assert landed_rows == [(n, value, 1) for n, value in enumerate(VALUES, 1)]
    assert rows(store.read(consumer.OFFSET_ROWS)) == [
        offsets[0],
        ("notices", 0, 9, "raw-loader"),
    ]


def test_uncommitted_rows_are_not_visible_until_restart(numbered, store, tmp_path):
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, rows(numbered)))
    start_job = partial(
        landing_job.start_landing_job,
        source,
        interval_seconds=0,
        cuts=BatchChunker(parts=3),
    )

    snapshot_before = store.snapshot()
    FaultInjectingStore(store, 2, after_commit=False).run(start_job)
    assert len((store.root / landing_job.VALUES.name / UNDATED).names()) == 2
    assert rows(
        landing_job.build_landing_report(snapshot_before, store.snapshot())
    ) == [("notices", 0, None, 2, 2, 2)]
    start_job(store, from_offsets=True).drain()
    assert rows(landing_job.landed_values(store)) == [(str(n), 1) for n in range(6)]


def test_commits_respect_max_offsets_including_gaps(store, tmp_path):
    log = [make_log_record(n, "a") for n in (10, 11, 13, 14, 30)] + [
        make_log_record(0, "b", partition=1)
    ]
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
    chunker = BatchChunker(max_offsets=4)
    landing_job.start_landing_job(
        source, store, interval_seconds=0, cuts=chunker
    ).drain()
    ledger_df = store.read(consumer.LEDGER)
    assert rows(
        ledger_df.select("commit_no", "partition_id", "from_offset", "until_offset")
    ) == [
        (1, 0, 10, 14),
        (1, 1, 0, 1),
        (2, 0, 14, 15),
        (3, 0, 30, 31),
    ]


def test_crash_drill_injects_crash_with_single_input_file(numbered, store, tmp_path):
    assert (
        landing_drill(
            FileLog(add_table_file(tmp_path, TOPIC_LOG, rows(numbered))), store
        )
        == 1
    )
    assert rows(landing_job.landed_values(store)) == [(str(n), 1) for n in range(6)]


def test_batch_is_scanned_once_for_ranges_and_once_per_chunk(store, tmp_path):
    for start_offset in (0, 3, 6):
        log_dir = add_table_file(
            tmp_path,
            TOPIC_LOG,
            [make_log_record(start_offset + n, "a") for n in range(3)],
        )
    source = FileLog(log_dir)
    chunker = BatchChunker(parts=3)
    with settings_unless_set(
        store.root.spark, {"spark.sql.files.minPartitionNum": "3"}
    ):
        job = landing_job.start_landing_job(
            source, store, interval_seconds=0, cuts=chunker
        )
        assert drain_and_count_input_rows(job) == (1 + 3) * 9
    assert (store.snapshot().version, landing_job.landed_values(store).count()) == (
        3,
        9,
    )


def test_crash_drill_lands_duplicate_and_null_records_across_offset_gap(
    store, tmp_path
):
    null_position_records = [
        make_log_record(None, "x"),
        make_log_record(4, "x", topic=None),
    ]
    for log in (
        [make_log_record(0, None)] * 4 + [make_log_record(1, "")] * 3,
        [],
        null_position_records,
        [make_log_record(8, "é")] * 2,
    ):
        source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
    snapshot_before = store.snapshot()
    assert landing_drill(source, store) == 1
    snapshot_after = store.snapshot()
    assert snapshot_after.version == 2
    assert rows(landing_job.build_landing_report(snapshot_before, snapshot_after)) == [
        ("notices", 0, None, 9, 4, 9)
    ]


def test_choose_crash_commit_avoids_full_scan_of_large_backlog(spark):
    row_id = col("id")
    partition = when(row_id < 50_000, row_id % 3).otherwise(raise_error("read too far"))
    backlog_df = spark.range(100_000, numPartitions=4).select(
        lit("notices").alias("topic"), partition.alias("partition_id")
    )
    assert drills._choose_crash_commit(backlog_df) == 2


@pytest.mark.parametrize(
    ("partitions", "fatal"),
    [([], 0), ([0, 1], 1), ([None, None], 2), ([0, 1, 2, 3], 1), ([0, 1, 2, 3, 3], 2)],
)
def test_choose_crash_commit_accounts_for_entire_backlog(
    spark, monkeypatch, partitions, fatal
):
    monkeypatch.setattr(drills, "_FIRST_RECORDS", 3)
    log = [
        make_log_record(n, "a", partition=partition)
        for n, partition in enumerate(partitions)
    ]
    assert drills._choose_crash_commit(make_dataframe(spark, TOPIC_LOG, log)) == fatal


def test_subscriber_reads_only_its_topic_and_discovers_new_partitions(store, tmp_path):
    def ingest_and_report(*log):
        source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
        landing_job.subscribe(
            source, store, "notices", "g", 2, interval_seconds=0
        ).drain()
        return rows(landing_job.build_subscription_report(store.snapshot(), "g"))

    other_topic_records = [
        make_log_record(0, "x", topic=topic) for topic in ("Notices", "notices-resend")
    ]
    first_report = ingest_and_report(
        make_log_record(5, "é"),
        make_log_record(6, None),
        make_log_record(8, "é"),
        *other_topic_records,
    )
    assert first_report == ingest_and_report() == [("notices", 0, 5, 9, 3, 4, 2, 2)]
    assert ingest_and_report(make_log_record(3, "a", partition=7)) == [
        *first_report,
        ("notices", 7, 3, 4, 1, 1, 1, 1),
    ]
    assert {topic for topic, *_ in rows(store.read(consumer.OFFSET_ROWS))} == {
        "notices"
    }


def test_subscription_query_lands_topic_within_commit_size_limit(spark, data_dir):
    expected = run_sql(
        """SELECT partition_id, min(msg_offset), max(msg_offset) + 1, count(*),
        sum(strlen(msg_value))::BIGINT FROM topic_log WHERE topic = 'notices' GROUP BY 1""",
        data_dir,
    )
    report = rows(streams.topic_subscription_landing(spark, data_dir))
    assert [row[:5] for row in report] == rows(expected)
    assert all(
        records / commits <= max_commit_size <= 2000
        for *_, records, _, commits, max_commit_size in report
    )


@pytest.fixture
def database(tmp_path):
    connect = partial(sqlite3.connect, tmp_path / "landing.db", timeout=60)
    database = Database(connect, placeholder="?", rows_per_transaction=2)
    execute(database, "CREATE TABLE landed_values (msg_value TEXT, n INT)")
    execute(
        database,
        """CREATE TABLE stored_offsets (topic, partition_id, next_offset, group_id,
            PRIMARY KEY (group_id, topic, partition_id))""",
    )
    return database


def execute(database, statement):
    with closing(database.connect()) as connection, connection:
        return connection.execute(statement).fetchall()


def read_landed_data(database):
    values = execute(database, "SELECT msg_value FROM landed_values ORDER BY 1")
    offsets = execute(
        database, "SELECT next_offset FROM stored_offsets ORDER BY partition_id"
    )
    return "".join(value for (value,) in values), [offset for (offset,) in offsets]


def test_replayed_batch_inserts_only_new_records(spark, numbered, database):
    database.land(numbered.filter("msg_offset < 3"), "g")
    database.land(
        numbered.union(
            make_dataframe(spark, TOPIC_LOG, [make_log_record(7, "x", partition=1)])
        ),
        "g",
    )
    assert read_landed_data(database) == ("012345x", [6, 8])


def test_failed_insert_rolls_back_offset(spark, numbered, database, tmp_path):
    source = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, rows(numbered)), in_offset_order=True
    )

    def run_job():
        options = {"interval_seconds": 0, "records_per_commit": 4}
        landing_job.start_database_landing(spark, source, database, **options).drain()

    execute(
        database,
        """CREATE TRIGGER refuse BEFORE INSERT ON landed_values WHEN NEW.msg_value = '3'
        BEGIN SELECT RAISE(ABORT, 'refused'); END""",
    )
    with pytest.raises(StreamingQueryException, match="refused"):
        run_job()
    assert read_landed_data(database) == ("01", [2])
    execute(database, "DROP TRIGGER refuse")
    run_job()
    assert read_landed_data(database) == ("012345", [6])


def test_database_landing_rejects_unordered_source(spark, database, tmp_path):
    with pytest.raises(ValueError, match="offset order"):
        landing_job.start_database_landing(spark, FileLog(str(tmp_path)), database)
