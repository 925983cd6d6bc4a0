"""Streaming tables stay correct with out-of-order records, multiple batches and restarts."""

import random
from functools import partial

import pytest

from tests.builders import (
    add_table_file,
    at,
    make_message,
    make_notice,
    to_naive_utc,
    make_log_record,
)
from tests.comparing import assert_results_equal, rows, run_sql
from topuplens.jobs.compaction import compact
from topuplens.plans.catalog import SQL
from topuplens.sinks.store import Store, Transaction
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import (
    PAYMENT_NOTICES,
    PROVINCES,
    RECHARGE_NOTICES,
    TOPIC_LOG,
)
from topuplens.streaming import (
    activity,
    boards,
    confirmations,
    deduplication,
    order_status,
    service_split,
)
from topuplens.streaming.drills import FaultInjectingStore


def split_into_random_thirds(spark, table, data_dir):
    shuffled = rows(table.read(spark, data_dir))
    random.Random(6).shuffle(shuffled)
    return [shuffled[i::3] for i in range(3)]


@pytest.fixture
def feed(spark, awkward_dir, store, tmp_path):
    """Run a job over three input batches, injecting a crash before and after one commit."""

    def run(start_job, tables=(TOPIC_LOG,)):
        def start(target_store):
            streams = [table.stream(spark, tmp_path) for table in tables]
            return start_job(*streams, target_store, interval_seconds=0)

        batches = {
            table: split_into_random_thirds(spark, table, awkward_dir)
            for table in tables
        }
        for batch_index in range(3):
            for table in tables:
                add_table_file(tmp_path, table, batches[table][batch_index])
            if batch_index != 1:
                start(Store(spark, store.root.path)).drain()
                continue
            crash_version = store.snapshot().version + 1
            for after_commit in (False, True):
                faulty_store = FaultInjectingStore(
                    store, crash_version, after_commit=after_commit
                )
                faulty_store.run(start)
                assert faulty_store.crashed

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(SQL[name], awkward_dir)


def test_leaderboard(spark, awkward_dir, store, feed, expected):
    feed(
        partial(boards.start_leaderboard, provinces=PROVINCES.read(spark, awkward_dir))
    )
    assert_results_equal(
        store.read(boards.LEADERBOARD), expected("stream_province_leaderboard")
    )


def test_rate_alerts(store, feed, expected):
    feed(boards.start_rate_alerts)
    assert_results_equal(
        store.read(boards.RATE_WINDOWS), expected("stream_success_rate_alerts")
    )


def test_deduplicated_hourly_kpis(store, feed, expected):
    feed(deduplication.start_deduplicated_kpi)
    assert_results_equal(
        store.read(deduplication.DISTINCT_HOURS), expected("stream_deduplicated_kpi")
    )


def test_payer_sessions(store, feed, expected):
    feed(activity.start_payer_sessions)
    assert_results_equal(
        activity.payer_sessions(store), expected("stream_payer_sessions")
    )


def test_inactivity_gaps(spark, awkward_dir, store, feed, expected):
    feed(
        partial(
            activity.start_silence_watch, provinces=PROVINCES.read(spark, awkward_dir)
        )
    )
    assert_results_equal(
        store.read(activity.INACTIVITY_GAPS), expected("stream_silent_provinces")
    )


def test_unconfirmed_payments(store, feed, expected):
    feed(confirmations.start_payment_watch, (PAYMENT_NOTICES, RECHARGE_NOTICES))
    assert_results_equal(
        store.read(confirmations.UNCONFIRMED_PAYMENTS),
        expected("stream_unconfirmed_payments"),
    )


def test_order_status_before_and_after_compaction(
    spark, awkward_dir, store, feed, expected
):
    table = order_status.ORDER_STATUS
    for _ in range(2):
        order_status.bootstrap_order_status(
            store, RECHARGE_NOTICES.read(spark, awkward_dir)
        )
    feed(order_status.start_status_updates)
    uncompacted = store.snapshot().portion(table)
    compact(store)
    compacted = store.snapshot().portion(table)

    assert len(compacted.folders) == len(compacted.dates) < len(uncompacted.folders)
    assert_results_equal(uncompacted.read(), expected("order_status_upsert"))
    assert_results_equal(compacted.read(), expected("order_status_upsert"))


def test_recharge_writes_one_row_regardless_of_pending_payment_count(
    spark, store, tmp_path
):
    add_table_file(
        tmp_path, PAYMENT_NOTICES, [make_notice(serial=n) for n in range(50)]
    )
    for recharges in ([], [make_notice(serial=7)], [make_notice(serial=7)]):
        add_table_file(tmp_path, RECHARGE_NOTICES, recharges)
        streams = [
            source.stream(spark, tmp_path)
            for source in (PAYMENT_NOTICES, RECHARGE_NOTICES)
        ]
        confirmations.start_payment_watch(*streams, store, interval_seconds=0).drain()
    unconfirmed_df = store.read(confirmations.UNCONFIRMED_PAYMENTS)
    assert (
        unconfirmed_df.count(),
        spark.read.parquet(*unconfirmed_df.inputFiles()).count(),
    ) == (49, 51)


@pytest.fixture
def unconfirmed_after(spark, store, tmp_path):
    """Process one batch of notices and return the payments that remain unconfirmed."""

    def run(payments, recharges):
        add_table_file(tmp_path, PAYMENT_NOTICES, payments)
        add_table_file(tmp_path, RECHARGE_NOTICES, recharges)
        streams = [
            source.stream(spark, tmp_path)
            for source in (PAYMENT_NOTICES, RECHARGE_NOTICES)
        ]
        confirmations.start_payment_watch(*streams, store, interval_seconds=0).drain()
        return rows(store.read(confirmations.UNCONFIRMED_PAYMENTS))

    return run


def test_same_batch_recharges_are_matched_with_single_anti_join(
    unconfirmed_after, monkeypatch, capsys
):
    original_add = Transaction.add

    def explain_and_add(transaction, table, df):
        df.explain()
        return original_add(transaction, table, df)

    monkeypatch.setattr(Transaction, "add", explain_and_add)
    assert (
        len(
            unconfirmed_after(
                [make_notice(serial=1), make_notice(serial=2)], [make_notice(serial=1)]
            )
        )
        == 1
    )
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert len(joins) == 1 and "LeftAnti" in joins[0]


def test_edge_case_notices_are_matched_within_and_across_batches(unconfirmed_after):
    def notice_for(request_id, **elapsed):
        return make_notice(requestId=request_id, logged_at=at(**elapsed))

    # Synthetic notices: duplicates, and records with a missing ID, result or timestamp.
    ignored = [notice_for(None), make_notice(requestId="late", bussinessRst=None)]
    no_timestamp = (*notice_for("late")[:-1], None)
    payments = [
        notice_for(""),
        notice_for(""),
        notice_for("late"),
        notice_for("late"),
        notice_for("same"),
        *ignored,
    ]
    recharges = [notice_for("same", minutes=-10)] * 2 + [
        notice_for("early", minutes=-10),
        no_timestamp,
        *ignored,
    ]
    empty_id_row = ("", to_naive_utc(at()), 2)
    late_row = ("late", to_naive_utc(at()), 2)
    assert unconfirmed_after(payments, recharges) == [empty_id_row, late_row]
    assert unconfirmed_after([], []) == [empty_id_row, late_row]
    recharges = [
        notice_for("", minutes=10, microseconds=1),
        notice_for("late", minutes=-10),
        notice_for("new"),
    ]
    assert unconfirmed_after([notice_for("early"), notice_for("new")], recharges) == [
        empty_id_row
    ]


def test_service_split(spark, awkward_dir, tmp_path, expected):
    output_dir = str(tmp_path / "split")
    for batch in split_into_random_thirds(spark, TOPIC_LOG, awkward_dir):
        add_table_file(tmp_path, TOPIC_LOG, batch)
        query = service_split.start_service_split(
            TOPIC_LOG.stream(spark, tmp_path), output_dir
        )
        query.awaitTermination()
    log_df = TOPIC_LOG.read(spark, awkward_dir)
    assert_results_equal(
        service_split.read_split_logs(spark, output_dir).select(*log_df.columns), log_df
    )

    service_counts = rows(expected("service_log_split"))
    for service in (None, "", "a/b=%", "reChargeNotifyReq"):
        expected_count = sum(
            count for name, _, count, _ in service_counts if name == service
        )
        assert (
            service_split.read_service_log(spark, output_dir, service).count()
            == expected_count
            > 0
        )


def test_late_order_closes_open_inactivity_gap(spark, store, provinces, tmp_path):
    def get_gaps_after(*log_records):
        add_table_file(tmp_path, TOPIC_LOG, log_records)
        activity.start_silence_watch(
            TOPIC_LOG.stream(spark, tmp_path), store, provinces, 0
        ).drain()
        return rows(store.read(activity.INACTIVITY_GAPS))

    open_gaps = get_gaps_after(
        make_log_record(0, make_message()),
        make_log_record(1, None, time=at(minutes=50)),
    )
    assert open_gaps == [("100", to_naive_utc(at()), "北京", None)]
    assert get_gaps_after(make_log_record(2, make_message(), time=at(minutes=30))) == []


@pytest.mark.parametrize(
    "first", [PAYMENT_NOTICES, RECHARGE_NOTICES], ids=lambda table: table.name
)
def test_payment_is_confirmed_across_midnight_in_either_arrival_order(
    spark, store, tmp_path, first
):
    event_times = {
        PAYMENT_NOTICES: at(hours=12, minutes=-5),
        RECHARGE_NOTICES: at(hours=12, minutes=5),
    }
    for table in event_times:
        add_table_file(tmp_path, table, [])
    unconfirmed_counts = []
    for table in sorted(event_times, key=lambda table: table is not first):
        add_table_file(tmp_path, table, [make_notice(logged_at=event_times[table])])
        streams = [source.stream(spark, tmp_path) for source in event_times]
        confirmations.start_payment_watch(*streams, store, interval_seconds=0).drain()
        unconfirmed_counts.append(
            store.read(confirmations.UNCONFIRMED_PAYMENTS).count()
        )
    assert unconfirmed_counts == [1 if first is PAYMENT_NOTICES else 0, 0]
