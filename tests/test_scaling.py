"""Exercise the operator code paths for large or skewed data by forcing them on small inputs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, timestamp_seconds

from tests.builders import (
    at,
    make_dataframe,
    make_notice,
    make_orders_df,
    to_naive_utc,
    make_log_record,
)
from tests.comparing import assert_results_equal, records, rows, run_sql
from topuplens.functions.times import DAY, HOUR, MINUTE
from topuplens.operators import (
    capacity,
    coverage,
    offsets,
    payments,
    scaling,
    sessions,
    trends,
)
from topuplens.plans.catalog import QUERIES, SQL
from topuplens.sources.tables import BATCH_RANGES, STORED_OFFSETS, TOPIC_LOG


@pytest.mark.parametrize(
    "name",
    [
        "catch_up_batch_plan",
        "consumer_group_lag",
        "consumer_processing_delay",
        "log_retention_plan",
        "raw_value_landing",
        "replay_double_count",
        "resume_offsets_from_hashes",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(scaling, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(offsets, "MAX_FILTER_TERMS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_results_equal(
        QUERIES[name](session, awkward_dir), run_sql(SQL[name], awkward_dir)
    )


def test_unread_filter_is_exact_for_many_partitions(spark):
    rng = random.Random(2)
    topic_partitions = [(topic, partition) for topic in "ab" for partition in range(90)]
    stored_offsets = {
        key: rng.randrange(2, 9) for key in rng.sample(topic_partitions, 150)
    }
    log = [
        make_log_record(n, None, topic=topic, partition=p)
        for topic, p in topic_partitions
        for n in range(8)
    ]
    positions_df = make_dataframe(
        spark, STORED_OFFSETS, [(*key, n) for key, n in stored_offsets.items()]
    )
    actual_df = offsets.unread(
        make_dataframe(spark, TOPIC_LOG, log), positions_df.drop("group_id")
    )
    assert [row[:3] for row in rows(actual_df)] == [
        r[:3] for r in log if r[2] >= stored_offsets.get(r[:2], 0)
    ]


def test_blockwise_running_aggregates_match_single_window(spark):
    rng = random.Random(3)
    values = [
        (rng.choice(["hot", "hot", "b", None]), n, rng.choice([None, n]))
        for n in range(300)
    ]
    df = spark.createDataFrame(values, "key string, n bigint, x bigint")
    actual_df = scaling.with_running_aggregates(
        df,
        ["key"],
        order=["n"],
        block=shiftright("n", 4),
        preceding={"sum": (F.sum, "x"), "min": (F.min, "x"), "max": (F.max, "x")},
        overall={"all": (F.sum, "x")},
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("n").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_cols = [
        getattr(F, name)("x").over(preceding_window).alias(name)
        for name in ("sum", "min", "max")
    ]
    assert_results_equal(
        actual_df.drop("block"),
        df.select("*", F.sum("x").over(key_window).alias("all"), *running_cols),
    )


def test_consumer_lag_is_exact_for_any_stored_offset(spark):
    rng = random.Random(11)
    time_by_offset = {
        offset: at(seconds=rng.randrange(999))
        for offset in rng.sample(range(-70, 400), 300)
    }
    stored_offsets = {
        *range(-66, -60),
        *range(60, 131),
        *rng.sample(range(-80, 410), 20),
    }
    log_df = make_dataframe(
        spark,
        TOPIC_LOG,
        [make_log_record(n, None, time=time) for n, time in time_by_offset.items()],
    )
    positions_df = make_dataframe(
        spark, STORED_OFFSETS, [("notices", 0, n, f"g{n}") for n in stored_offsets]
    )

    unread_times = {
        n: [
            to_naive_utc(time) for offset, time in time_by_offset.items() if offset >= n
        ]
        for n in stored_offsets
    }
    lag_df = capacity.compute_consumer_lag(positions_df, log_df).select(
        "next_offset", "unread", "oldest_unread"
    )
    assert rows(lag_df) == [
        (n, len(unread_times[n]), min(unread_times[n], default=None))
        for n in sorted(stored_offsets)
    ]


def test_gaps_and_overlaps_are_merged_across_blocks(spark):
    block_size = 2**offsets.WINDOW_BLOCK_BITS
    offset_ranges = [
        (0, 9 * block_size),
        (5, 7 * block_size),
        (2 * block_size, 3 * block_size + 1),
        (2**62, 2**62 + 1),
    ]
    ranges_df = make_dataframe(
        spark, BATCH_RANGES, [("g", "t", 0, *bounds, at()) for bounds in offset_ranges]
    )
    assert [row[3:] for row in rows(coverage.find_gaps_and_overlaps(ranges_df))] == [
        (5, 7 * block_size, "repeated", 3),
        (9 * block_size, 2**62, "skipped", 0),
    ]


def test_continuously_active_payer_has_one_session_across_days(spark):
    seconds = range(0, 3 * DAY + 1, 10 * MINUTE)
    log_df = make_dataframe(
        spark,
        TOPIC_LOG,
        [make_log_record(n, None, time=at(seconds=n)) for n in seconds],
    )
    events_df = log_df.select(
        "msg_key", *sessions.event_session_bounds("broker_time"), lit(1).alias("total")
    )
    daily_sessions_df = sessions.merge_within_dates(events_df, ["msg_key"], 10 * MINUTE)
    assert daily_sessions_df.count() == 4
    assert rows(
        sessions.merge_across_midnight(daily_sessions_df, ["msg_key"], 10 * MINUTE)
    ) == [("acct-1", to_naive_utc(at()), to_naive_utc(at(days=3)), len(seconds))]


def test_hot_key_yields_few_confirmation_intervals_per_slot(spark):
    hot_key_df = spark.range(5 * HOUR).select(
        lit("hot").alias("request_id"), timestamp_seconds("id").alias("logged_at")
    )
    slot_counts_df = (
        payments.build_confirmation_intervals(hot_key_df).groupBy("slot").count()
    )
    assert max(count for _, count in rows(slot_counts_df)) <= 8


@pytest.mark.parametrize("weight", [0.2, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(4)
    result_codes = [rng.choice(["0000", "1001"]) for _ in range(5000)]
    notices = [
        make_notice(at(hours=3 * n), bussinessRst=code)
        for n, code in enumerate(result_codes)
    ]
    hourly_rows = records(
        trends.smoothed_success_rate(make_orders_df(spark, notices), weight)
    )
    hourly_rows.sort(key=lambda row: row["hour_start"])

    expected = [float(result_codes[0] == "0000")]
    for code in result_codes[1:]:
        expected.append(weight * (code == "0000") + (1 - weight) * expected[-1])
    assert [row["smoothed"] for row in hourly_rows] == pytest.approx(expected, rel=1e-9)
    assert [row["baseline"] for row in hourly_rows[1:]] == pytest.approx(
        expected[:-1], rel=1e-9
    )
    assert hourly_rows[0]["baseline"] is None
