"""Tests that processing delay metrics are exact without materializing per-record state."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from tests.builders import at, make_dataframe, to_naive_utc, make_log_record
from tests.comparing import rows
from topuplens.operators import delays
from topuplens.sources.tables import BATCH_RANGES, TOPIC_LOG
from topuplens.workspace import materialize

METRIC_COLUMNS = ["group_id", "processed", "on_time", "p50_ms", "p95_ms", "max_ms"]


def test_high_volume_hour_materializes_far_fewer_rows_than_input(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(delays, "materialize", materialize_and_count)
    log_df = spark.range(100_000).select(
        lit("notices").alias("topic"),
        lit(0).cast("bigint").alias("partition_id"),
        col("id").alias("msg_offset"),
        timestamp_millis(unix_millis(lit(at())) + col("id")).alias("broker_time"),
    )
    ranges_df = make_dataframe(
        spark, BATCH_RANGES, [("g", "notices", 0, 0, 100_000, at(seconds=100))]
    )
    report_df = delays.compute_processing_delays(log_df, ranges_df, on_time_ms=2000)
    assert rows(report_df.select(METRIC_COLUMNS)) == [
        ("g", 100_000, 2000, 50_000, 95_000, 100_000)
    ]
    assert max(row_counts) < 3000


def test_first_batch_time_is_joined_without_aggregation(spark, capsys):
    log_df = make_dataframe(
        spark, TOPIC_LOG, [make_log_record(n, None) for n in (0, 1, 1)]
    )
    replayed_ranges = [
        ("g", "notices", 0, 0, 2, at(seconds=5)),
        ("g", "notices", 0, 1, 2, at(seconds=3)),
    ]
    first_batch_df = delays.with_first_batch_time(
        log_df, make_dataframe(spark, BATCH_RANGES, replayed_ranges)
    )
    first_batch_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert rows(first_batch_df.select("msg_offset", "batch_time")) == [
        (0, to_naive_utc(at(seconds=5))),
        (1, to_naive_utc(at(seconds=3))),
    ]


@pytest.mark.parametrize("base", [-(2**63), -300, 2**63 - 701])
def test_delays_are_exact_with_overlapping_ranges(spark, base):
    rng = random.Random(base)
    arrivals = {base + n: rng.randrange(9000) for n in rng.sample(range(700), 500)}
    batches = [
        (
            group,
            *sorted(base + rng.randrange(701) for _ in range(2)),
            rng.randrange(12_000),
        )
        for group, count in {"few": 3, "some": 12, "many": 200}.items()
        for _ in range(count)
    ]
    delays_by_group = defaultdict(dict)
    for group, start, end, ms in sorted(
        batches, key=lambda batch: batch[-1], reverse=True
    ):
        delays_by_group[group] |= {
            n: ms - arrival_ms for n, arrival_ms in arrivals.items() if start <= n < end
        }
    expected = []
    for group in sorted(delays_by_group):
        sorted_delays, count = sorted(delays_by_group[group].values()), len(
            delays_by_group[group]
        )
        percentiles = (
            sorted_delays[(count * percent + 99) // 100 - 1]
            for percent in (50, 95, 100)
        )
        expected.append(
            (group, count, sum(ms <= 2000 for ms in sorted_delays), *percentiles)
        )

    log = [
        make_log_record(n, None, time=at(milliseconds=ms)) for n, ms in arrivals.items()
    ]
    ranges = [
        (group, "notices", 0, *bounds, at(milliseconds=ms))
        for group, *bounds, ms in batches
    ]
    report_df = delays.compute_processing_delays(
        make_dataframe(spark, TOPIC_LOG, log),
        make_dataframe(spark, BATCH_RANGES, ranges),
        on_time_ms=2000,
    )
    assert rows(report_df.select(METRIC_COLUMNS)) == expected
