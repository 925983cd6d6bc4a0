"""Tests that the KPI job counts records exactly once across batching, crashes, stops and restarts."""

import logging
import random
import threading
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import (
    add_table_file,
    at,
    make_dataframe,
    make_message,
    make_log_record,
)
from tests.comparing import (
    assert_results_equal,
    records,
    rows,
    drain_and_count_input_rows,
    run_sql,
)
from topuplens.jobs import compaction
from topuplens.operators.offsets import get_hash_positions
from topuplens.plans import streams
from topuplens.plans.catalog import SQL
from topuplens.sinks.store import Store, Transaction
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import COUNTER_STORE, OFFSET_HASHES, PROVINCES, TOPIC_LOG
from topuplens.streaming import consumer, kpi_job
from topuplens.streaming.cuts import BatchChunker
from topuplens.streaming.drills import FaultInjectingStore, kpi_drill


@pytest.fixture
def count(store, provinces):
    """Return a function that runs the KPI job until its source is drained."""

    def run_job(source, **options):
        kpi_job.start_kpi_job(
            source, store, provinces, interval_seconds=0, **options
        ).drain()

    return run_job


def make_order_records(*offsets):
    return [make_log_record(offset, make_message(serial=offset)) for offset in offsets]


def read_order_count(store):
    counters = rows(store.read(kpi_job.COUNTERS))
    return sum(amount for _, field, amount in counters if field == "total")


def read_next_offsets(store):
    positions_df = get_hash_positions(
        store.read(consumer.OFFSET_ENTRIES), kpi_job.KPI_GROUP
    )
    return [offset for _, _, offset in rows(positions_df)]


def test_counts_exactly_once_with_crashes_before_and_after_commit(
    spark, awkward_dir, store, tmp_path
):
    log = rows(TOPIC_LOG.read(spark, awkward_dir))
    random.Random(5).shuffle(log)
    for file_index in range(3):
        log_dir = add_table_file(tmp_path, TOPIC_LOG, log[file_index::3])

    def start_job(target_store):
        provinces = PROVINCES.read(spark, awkward_dir)
        return kpi_job.start_kpi_job(
            FileLog(log_dir, 1), target_store, provinces, interval_seconds=0
        )

    for after_commit, visible_batches in ((False, 1), (True, 2)):
        faulty_store = FaultInjectingStore(store, 2, after_commit=after_commit)
        faulty_store.run(start_job)
        assert faulty_store.crashed
        assert (
            store.read(consumer.LEDGER).select("commit_no").distinct().count()
            == visible_batches
        )
    start_job(store).drain()

    assert store.snapshot().version == 3
    assert_results_equal(
        store.read(kpi_job.COUNTERS), run_sql(SQL["recharge_kpi_stream"], awkward_dir)
    )
    expected_rejects = run_sql(SQL["rejected_record_quarantine"], awkward_dir)
    assert_results_equal(store.read(kpi_job.QUARANTINE), expected_rejects)


def test_batch_without_orders_advances_offsets(store, count, tmp_path):
    count(
        FileLog(
            add_table_file(
                tmp_path,
                TOPIC_LOG,
                [make_log_record(41, make_message(serviceName="other"))],
            )
        )
    )
    assert rows(store.read(kpi_job.COUNTERS)) == []
    assert read_next_offsets(store) == [42]


@pytest.mark.parametrize("from_offsets", [False, True])
def test_restart_without_new_records_commits_nothing(
    store, count, tmp_path, from_offsets
):
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(0, 1)))
    count(source)
    count(source, from_offsets=from_offsets)
    assert (store.snapshot().version, read_order_count(store)) == (1, 2)


def test_late_file_with_lower_offsets_is_counted_after_restart(store, count, tmp_path):
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(8, 9))))
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(3))))
    assert (read_order_count(store), read_next_offsets(store)) == (3, [10])


def test_switching_back_to_previous_source_does_not_double_count(
    store, count, tmp_path
):
    original_source = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, make_order_records(0))
    )
    count(original_source)
    add_table_file(tmp_path, TOPIC_LOG, make_order_records(1, 2))
    count(FileLog(original_source.path, topics=["notices"]))
    add_table_file(tmp_path, TOPIC_LOG, make_order_records(3))
    count(original_source)
    assert (read_order_count(store), read_next_offsets(store)) == (4, [4])


def test_resume_from_stored_offsets_fails_if_lower_offsets_are_unread(
    store, count, tmp_path
):
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(8, 9))))
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(3)))
    with pytest.raises(ValueError, match="unread records"):
        count(source, from_offsets=True)
    with pytest.raises(ValueError, match="unread records"):
        count(FileLog(str(tmp_path / "elsewhere")))
    count(source)
    count(source, from_offsets=True)
    assert read_order_count(store) == 3


def test_partially_committed_batch_resumes_with_different_chunking(
    store, provinces, count, tmp_path
):
    source = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, make_order_records(0, 1, 2, 3, 4))
    )

    def start_job(target_store):
        chunker = BatchChunker(max_offsets=2)
        return kpi_job.start_kpi_job(
            source, target_store, provinces, interval_seconds=0, cuts=chunker
        )

    FaultInjectingStore(store, 1, after_commit=True).run(start_job)
    assert read_order_count(store) == 2
    count(source)
    assert (store.snapshot().version, read_order_count(store)) == (2, 5)


def test_restart_scans_batch_only_for_remaining_chunk(store, provinces, tmp_path):
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(*range(9))))
    options = {
        "provinces": provinces,
        "interval_seconds": 0,
        "cuts": BatchChunker(parts=3),
    }
    start_job = partial(kpi_job.start_kpi_job, source, **options)
    FaultInjectingStore(store, 2, after_commit=True).run(start_job)
    assert drain_and_count_input_rows(start_job(store)) == 9
    assert (store.snapshot().version, read_order_count(store)) == (3, 9)


def test_later_batch_does_not_reuse_ranges_from_crashed_batch(
    store, provinces, count, tmp_path
):
    source = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, make_order_records(5, 6, 7, 8))
    )
    options = {
        "provinces": provinces,
        "interval_seconds": 0,
        "cuts": BatchChunker(parts=2),
    }
    start_job = partial(kpi_job.start_kpi_job, source, **options)
    FaultInjectingStore(store, 1, after_commit=True).run(start_job)
    add_table_file(tmp_path, TOPIC_LOG, make_order_records(1, 20))
    count(source, cuts=BatchChunker(max_offsets=100))
    assert (read_order_count(store), read_next_offsets(store)) == (6, [21])


def test_crash_drill_matches_uninterrupted_run_on_edge_cases(
    spark, store, provinces, tmp_path
):
    # Synthetic data: duplicate offsets, offset gaps, malformed messages and null topics or offsets.
    malformed = [
        make_log_record(3, None),
        make_log_record(4, "", partition=1),
        make_log_record(9, "{cut", partition=1),
    ]
    null_position_records = [
        make_log_record(None, make_message()),
        make_log_record(5, make_message(), topic=None),
    ]
    log = make_order_records(0, 0, 1, 14, 14, 29) + malformed + null_position_records
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
    baseline_store = Store(spark, tmp_path / "once")
    kpi_job.start_kpi_job(
        source, baseline_store, provinces, interval_seconds=0, cuts=BatchChunker(3)
    ).drain()
    assert kpi_drill(source, store, provinces) == 2
    assert read_order_count(store) == 6
    for table in (kpi_job.COUNTERS, kpi_job.QUARANTINE, consumer.OFFSET_ENTRIES):
        assert_results_equal(store.read(table), baseline_store.read(table))


def test_digest_is_materialized_before_concurrent_writes(
    spark, count, tmp_path, monkeypatch
):
    original_add_all = Transaction.add_all
    new_rdd_counts = []

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def add_all_spy(transaction, additions):
        new_rdd_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return original_add_all(transaction, additions)

    initial_rdd_ids = get_cached_rdd_ids()
    monkeypatch.setattr(Transaction, "add_all", add_all_spy)
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(0, 1))))
    assert new_rdd_counts == [1]


@pytest.mark.parametrize(("offsets", "commits"), [((0, 1, 2), 3), ((7,), 1)])
def test_crash_drill_injects_two_crashes_regardless_of_file_layout(
    store, provinces, tmp_path, offsets, commits
):
    for log in ([], make_order_records(*offsets), []):
        source = FileLog(add_table_file(tmp_path, TOPIC_LOG, log))
    assert kpi_drill(source, store, provinces) == 2
    assert (store.snapshot().version, read_order_count(store)) == (
        commits,
        len(offsets),
    )


def test_crash_drill_fails_if_crash_is_never_triggered(store, provinces, tmp_path):
    source = FileLog(add_table_file(tmp_path, TOPIC_LOG, []))
    with pytest.raises(RuntimeError, match="ended before commit 1"):
        FaultInjectingStore(store, 1, after_commit=False).run(
            lambda target_store: kpi_job.start_kpi_job(
                source, target_store, provinces, interval_seconds=0
            )
        )


def test_backlog_excludes_records_arriving_after_commit(spark, store, count, tmp_path):
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(0, 1))))
    log_df = make_dataframe(
        spark,
        TOPIC_LOG,
        [*make_order_records(0, 1, 4), make_log_record(9, None, time=at(weeks=9000))],
    )
    [commit] = records(consumer.batch_health(store, log_df))
    assert commit["backlog_offsets"] == 3


def test_resumes_from_imported_state_and_preserves_unrelated_entries(
    spark, store, count, tmp_path
):
    unrelated_counter = ("kpi2:20240228", "money", "39.700000000000003")
    counters_df = make_dataframe(
        spark,
        COUNTER_STORE,
        [("kpi:20240228", *unrelated_counter[1:]), unrelated_counter],
    )
    other_group_offset = ("notices-other", "0", "junk")
    offset_hashes_df = make_dataframe(
        spark, OFFSET_HASHES, [("notices-kpi-main", "0", "2"), other_group_offset]
    )
    kpi_job.import_kpi_state(store, counters_df, offset_hashes_df)
    count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(1, 2, 3))))

    assert ("kpi:20240228", "money", Decimal("59.70")) in rows(
        store.read(kpi_job.COUNTERS)
    )
    assert unrelated_counter in rows(kpi_job.export_entries(store))
    assert other_group_offset in rows(store.read(consumer.OFFSET_ENTRIES))
    assert read_next_offsets(store) == [4]
    with pytest.raises(ValueError, match="already has counters"):
        kpi_job.import_kpi_state(store, counters_df, offset_hashes_df)


def test_graceful_stop_commits_in_flight_batch(store, provinces, count, tmp_path):
    add_table_file(tmp_path, TOPIC_LOG, make_order_records(0))
    source = FileLog(
        add_table_file(tmp_path, TOPIC_LOG, make_order_records(1)), files_per_batch=1
    )
    batch_started = threading.Event()

    def publish(entries_df):
        batch_started.set()
        entries_df.count()

    job = kpi_job.start_kpi_job(
        source, store, provinces, interval_seconds=0, publish=publish
    )
    assert batch_started.wait(120)
    job.stop()
    assert job.wait(60)
    assert read_order_count(store) == 1
    count(source)
    assert read_order_count(store) == 2


def test_compaction_runs_concurrently_with_stream(
    store, count, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(compaction, "MERGE_AT", 2)
    with compaction.StoreMaintenance(store).in_background(every_seconds=0.1):
        count(
            FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(*range(6)))),
            cuts=BatchChunker(parts=6),
        )
    assert (read_order_count(store), read_next_offsets(store)) == (6, [6])
    assert store.read(consumer.LEDGER).count() == 6
    assert len(store.snapshot().portion(kpi_job.COUNTERS).folders) < 6
    assert "could not tidy" not in caplog.text


def test_offset_ranges_are_logged(count, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="topuplens"):
        count(FileLog(add_table_file(tmp_path, TOPIC_LOG, make_order_records(5, 7))))
    assert "kpi-main read notices/0 from offset 5 until 8" in caplog.messages


def test_batch_health_accounts_for_every_record(spark, awkward_dir):
    health_rows = records(
        streams.stream_batch_health(spark, awkward_dir).orderBy("commit_no")
    )
    log = rows(
        TOPIC_LOG.read(spark, awkward_dir).select("topic", "partition_id", "msg_offset")
    )
    assert len({row["commit_no"] for row in health_rows}) > 1
    assert sum(row["records"] for row in health_rows) == len(log)
    assert health_rows[0]["batch_backlog"] > health_rows[-1]["batch_backlog"] == 0

    next_offsets = {}
    for row in health_rows:
        topic_partition = row["topic"], row["partition_id"]
        partition_offsets = [
            offset for *key, offset in log if tuple(key) == topic_partition
        ]
        committed_range = range(row["from_offset"], row["until_offset"])
        assert row["records"] == sum(
            offset in committed_range for offset in partition_offsets
        )
        assert (
            row["backlog_offsets"] == max(partition_offsets) + 1 - committed_range.stop
        )
        assert (
            len(committed_range)
            <= (max(partition_offsets) - min(partition_offsets)) // 3 + 1
        )
        assert committed_range.start >= next_offsets.get(topic_partition, 0)
        assert row["processing_ms"] > 0
        next_offsets[topic_partition] = committed_range.stop
