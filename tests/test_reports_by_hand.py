"""Check reports against small cases calculated by hand from each report's intended behaviour.

All messages here, including the malformed ones, are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    PROVINCE_NAMES,
    at,
    make_message,
    make_notice,
    to_naive_utc,
    make_log_record,
    write_tables,
)
from tests.comparing import rows, run_sql
from topuplens.plans.catalog import QUERIES
from topuplens.sources.tables import ALL_TABLES


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on input rows passed by table name and return the selected columns."""

    def run(query_name, columns, **table_rows):
        data_dir = write_tables(
            tmp_path, {table: table_rows.get(table.name, []) for table in ALL_TABLES}
        )
        return rows(QUERIES[query_name](spark, data_dir).select(*columns.split()))

    return run


def make_log_records(*values):
    return [make_log_record(offset, value) for offset, value in enumerate(values)]


def test_repair_recovers_only_rejected_records_with_formatting_errors(report):
    log = make_log_records(
        make_message(),
        f"INFO {make_message()}",
        make_message(chargefee="¥5"),
        make_message(receiveNotifyTime="2024-02-28 12:00:07"),
        make_message(chargefee="five"),
        f"INFO {make_message(serviceName='other')}",
    )
    assert report(
        "rejected_record_repair", "msg_offset money times_ms", topic_log=log
    ) == [
        (1, 10, 1000),
        (2, 5, 1000),
        (3, 10, 7000),
    ]


def test_province_code_repair_requires_unique_lookup_match(report):
    codes = ["47", "47", " 100", "100", "999", "5"]
    tables = {
        "topic_log": make_log_records(
            *(make_message(provinceCode=code) for code in codes)
        ),
        "provinces": [*PROVINCE_NAMES, ("05", "A"), ("005", "B")],
    }
    assert report(
        "province_code_repair", "province_code listed_code total money", **tables
    ) == [
        (" 100", "100", 1, 10),
        ("47", "047", 2, 20),
    ]


def test_settled_overview_deduplicates_requests_by_latest_notice(report):
    tables = {
        "recharge_notices": [
            make_notice(serial=1, bussinessRst="1001"),
            *[make_notice(serial=2)] * 2,
        ],
        "topic_log": [
            make_log_record(0, make_message(serial=1, chargefee="30"), time=at(days=2)),
            make_log_record(
                1, make_message(serial=2, bussinessRst="1001"), time=at(days=2)
            ),
        ],
    }
    assert report("kpi_settled_overview", "day total success money", **tables) == [
        ("20240228", 2, 1, 30)
    ]


def test_landed_overview_weights_messages_by_count(report):
    values = [(make_message(), 3), (make_message(bussinessRst="1001"), 1), ("junk", 5)]
    columns = "total success money times_ms success_rate avg_ms"
    assert report("kpi_landed_overview", columns, landed_values=values) == [
        (4, 3, 30, 3000, 0.75, 1000)
    ]


def test_channel_is_an_optional_top_level_field(report):
    log = make_log_records(
        make_message(channel="app"),
        make_message(channel="app", bussinessRst="1001"),
        make_message(trace={"channel": "app"}),
    )
    assert report(
        "kpi_channel_overview", "channel total success_rate", topic_log=log
    ) == [
        (None, 1, 1.0),
        ("app", 2, 0.5),
    ]


def test_cohorts_group_payers_by_week_of_first_success(report):
    notices = [make_notice(payer=payer) for payer in ("a", "a", "b", None)]
    notices += [make_notice(payer="c", bussinessRst="1001")]
    notices += [make_notice(at(weeks=2), payer=payer) for payer in "ac"]
    columns = "cohort_week weeks_later payers money retention"
    assert report("payer_retention_cohorts", columns, recharge_notices=notices) == [
        (date(2024, 2, 26), 0, 2, 30, 1.0),
        (date(2024, 2, 26), 2, 1, 10, 0.5),
        (date(2024, 3, 11), 0, 1, 10, 1.0),
    ]


def test_throughput_sums_deduplicated_partition_ranges_per_batch(report):
    ranges = [
        ("g", "t", 0, 0, 5, at()),
        ("g", "t", 0, 0, 5, at()),
        ("g", "t", 1, 0, 4, at()),
    ]
    ranges += [
        ("g", "t", 0, 5, 12, at(seconds=2)),
        ("g", "t", 0, 12, 12, at(seconds=4)),
    ]
    columns = "hour_start batches empty_batches offsets largest_batch widest_range"
    assert report("consumer_throughput_by_hour", columns, batch_ranges=ranges) == [
        (to_naive_utc(at()), 3, 1, 16, 9, 7)
    ]


def test_fulfilment_delay_spans_first_payment_to_first_successful_recharge(report):
    tables = {
        "payment_notices": [make_notice(serial=n) for n in (1, 2, 3)],
        "recharge_notices": [
            make_notice(serial=1, logged_at=at(minutes=1)),
            make_notice(serial=1, logged_at=at(minutes=30)),
            make_notice(serial=2, logged_at=at(minutes=3)),
            make_notice(serial=3, bussinessRst="1001"),
            make_notice(serial=4),
        ],
    }
    columns = "paid_requests recharged within_1m within_10m avg_delay_ms max_delay_ms"
    assert report("payment_fulfilment_delay", columns, **tables) == [
        (3, 2, 1, 2, 120_000, 180_000)
    ]


def test_consumer_starts_at_stored_or_earliest_offset(report):
    tables = {
        "topic_log": [
            make_log_record(n, None, partition=p) for p in (0, 1) for n in (10, 19)
        ],
        "stored_offsets": [
            ("notices", 0, 4, "raw-loader"),
            ("notices", 1, 30, "raw-loader"),
        ],
        "offset_hashes": [
            ("notices-kpi-main", "0", "15"),
            ("notices-kpi-main", "1", "junk"),
        ],
    }
    columns = "group_id partition_id begin_offset backlog_offsets expired_offsets"
    assert report("consumer_starting_offsets", columns, **tables) == [
        ("kpi-main", 0, 15, 5, 0),
        ("kpi-main", 1, 10, 10, 0),
        ("raw-loader", 0, 10, 10, 6),
        ("raw-loader", 1, 30, 0, 0),
    ]


def test_replay_range_extends_through_last_order_of_day(report):
    log = make_log_records(
        "junk", make_message(), make_message(at(days=1)), None, make_message(), "junk"
    )
    assert report(
        "day_replay_ranges", "day from_offset until_offset orders", topic_log=log
    ) == [
        ("20240228", 1, 5, 2),
        ("20240229", 2, 3, 1),
    ]


def test_processing_delay_uses_earliest_batch_containing_record(report):
    tables = {
        "topic_log": [make_log_record(n, None) for n in (0, 1, 300, 2**40)],
        "batch_ranges": [
            ("g", "notices", 0, 0, 1, at(microseconds=-1)),
            ("g", "notices", 0, 0, 2, at(seconds=2)),
            ("g", "notices", 0, 1, 2**40, at(seconds=9)),
            ("idle", "notices", 0, 1, 1, at()),
        ],
    }
    columns = "group_id records processed on_time p50_ms p95_ms max_ms"
    assert report("consumer_processing_delay", columns, **tables) == [
        ("g", 4, 3, 2, 2000, 9000, 9000),
        ("idle", 4, 0, 0, None, None, None),
    ]


def test_retention_is_bounded_by_slowest_consumer_across_offset_stores(report):
    log = [
        make_log_record(n, "xy", partition=p) for p in range(3) for n in range(10, 20)
    ]
    tables = {
        "topic_log": [*log, make_log_record(0, "xy", topic="unread")],
        "stored_offsets": [("notices", p, 18, "export") for p in (0, 1)],
        "offset_hashes": [
            ("notices-board", str(p), n) for p, n in enumerate(["14", "junk", "16"])
        ],
    }
    columns = (
        "topic partition_id slowest_group keep_from droppable_records droppable_bytes"
    )
    assert report("log_retention_plan", columns, **tables) == [
        ("notices", 0, "board", 14, 4, 8),
        ("notices", 1, "board", 10, 0, 0),
        ("notices", 2, "export", 10, 0, 0),
        ("unread", 0, None, None, 0, 0),
    ]


def test_droppable_sample_records_were_consumed_by_every_group(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    offsets_sql = """SELECT topic || '-' || group_id, partition_id::VARCHAR, next_offset::VARCHAR
        FROM stored_offsets UNION ALL FROM offset_hashes"""
    positions = {
        (key, field): value
        for key, field, value in rows(run_sql(offsets_sql, data_dir))
    }
    groups = {
        key.partition("notices-")[2].removeprefix("resend-") for key, _ in positions
    }
    plan = (
        QUERIES["log_retention_plan"](spark, data_dir)
        .filter("droppable_records > 0")
        .collect()
    )
    assert plan and groups > {"kpi-main", "raw-loader"}
    for row in plan:
        for group in groups:
            assert (
                int(positions[f"{row.topic}-{group}", str(row.partition_id)])
                >= row.keep_from
            )
