"""Compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import query_orders, rows
from topuplens.operators import sketches
from topuplens.plans import estimates


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_requests_and_payers(spark, data_dir):
    exact = query_orders(
        """SELECT day, province_code, count(*), count(DISTINCT request_id), count(DISTINCT payer)
        FROM live GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST""",
        data_dir,
    )
    expected = [
        (*row[:3], near(row[3]), near(row[4]) if row[4] else 0) for row in exact
    ]
    assert rows(estimates.approx_distinct_requests(spark, data_dir)) == expected


def test_rolling_payers(spark, data_dir):
    successful_orders = query_orders(
        "SELECT day, started_at::DATE, payer FROM past WHERE ok AND payer IS NOT NULL",
        data_dir,
    )
    expected = []
    for day, window_end in sorted({row[:2] for row in successful_orders}):
        order_ages = [
            ((window_end - date).days, payer) for _, date, payer in successful_orders
        ]
        window_payers = [
            {payer for age, payer in order_ages if 0 <= age < days}
            for days in (1, 7, 28)
        ]
        expected.append(
            (
                day,
                sum(age == 0 for age, _ in order_ages),
                *map(near, map(len, window_payers)),
            )
        )
    assert rows(estimates.approx_rolling_payers(spark, data_dir)) == expected


def test_hourly_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    exact = query_orders(
        """SELECT day, hour, list(times_ms ORDER BY times_ms)
        FROM live WHERE ok GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    )
    actual = rows(estimates.approx_duration_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (day, hour, len(ms)) for day, hour, ms in exact
    ]
    for (_, _, count, *percentiles), (_, _, durations) in zip(actual, exact):
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, ms in enumerate(durations, 1) if ms == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def assert_heavy_hitters(actual, exact):
    total_orders = sum(exact.values())
    payers = {payer for payer, _, _ in actual}
    assert payers >= {
        payer for payer, count in exact.items() if count >= 0.005 * total_orders
    }
    for payer, reported_total, estimate in actual:
        assert reported_total == total_orders
        assert exact[payer] >= 0.004 * total_orders
        assert abs(estimate - exact[payer]) <= 0.001 * total_orders


def test_heavy_hitter_payers(spark, data_dir):
    counts_sql = "SELECT payer, count(*) FROM live WHERE payer IS NOT NULL GROUP BY 1"
    exact = dict(query_orders(counts_sql, data_dir))
    assert_heavy_hitters(rows(estimates.approx_heavy_payers(spark, data_dir)), exact)


def test_heavy_hitter_payers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    payer = (
        when(bucket < 5, "on the limit")
        .when(bucket < 8, "too light")
        .when(bucket < 341, "dealer")
        .otherwise(col("id").cast("string"))
    )
    orders_df = spark.range(600_000, numPartitions=5).select(payer.alias("payer"))
    assert_heavy_hitters(
        rows(sketches.find_heavy_hitter_payers(orders_df)),
        dict(rows(orders_df.groupBy("payer").count())),
    )
