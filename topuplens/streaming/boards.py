"""Streaming dashboard tables: the province leaderboard and success rate alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topuplens.functions.times import MINUTE, floor_to_period
from topuplens.operators.kpi import (
    success_by_province_name,
    rank_province_names,
    success_rate,
    aggregate_measures,
)
from topuplens.operators.notices import extract_log_orders, filter_valid_start_time
from topuplens.operators.scaling import repartition_if_few_splits
from topuplens.sinks.store import (
    Store,
    Table,
    Transaction,
    partition_by_day_prefix,
    partition_by_utc_date,
)
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.streaming.runner import StreamJob, start_transactional_stream

WINDOW_MINUTES = 15
SLIDE_MINUTES = 5
ALERT_MIN_ORDERS = 5
ALERT_THRESHOLD_PERCENT = 80

SCORES = Table(
    "province_scores",
    "day string, province_name string, success bigint",
    date=partition_by_day_prefix("day"),
    combine=lambda scores: aggregate_measures(scores, "day", "province_name"),
)
LEADERBOARD = Table(
    "leaderboard",
    "day string, place int, province_name string, score bigint",
    date=partition_by_day_prefix("day"),
)


def start_leaderboard(
    records: DataFrame,
    store: Store,
    provinces: DataFrame,
    interval_seconds: float = BATCH_SECONDS,
) -> StreamJob:
    """Start a stream that upserts daily province scores and re-ranks the days each batch changes."""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        updated_dates = transaction.add(
            SCORES,
            success_by_province_name(
                extract_log_orders(repartition_if_few_splits(batch)), provinces
            ),
        ).dates
        top_provinces = rank_province_names(transaction.read(SCORES, updated_dates))
        transaction.replace(
            LEADERBOARD,
            top_provinces.withColumnRenamed("success", "score"),
            updated_dates,
        )

    return start_transactional_stream(
        store, LEADERBOARD.name, records, write_batch, interval_seconds
    )


def _aggregate_rate_windows(counts: DataFrame) -> DataFrame:
    total, success = col("total"), col("success")
    should_alert = (total >= ALERT_MIN_ORDERS) & (
        success * 100 < total * ALERT_THRESHOLD_PERCENT
    )
    window_totals = aggregate_measures(counts, "window_start", "province_code")
    return window_totals.select("*", success_rate(), should_alert.alias("alert"))


RATE_WINDOWS = Table(
    "rate_windows",
    "window_start timestamp, province_code string, total bigint, success bigint, "
    "success_rate double, alert boolean",
    date=partition_by_utc_date("window_start"),
    combine=_aggregate_rate_windows,
)


def start_rate_alerts(
    records: DataFrame, store: Store, interval_seconds: float = BATCH_SECONDS
) -> StreamJob:
    """Start tracking success rates per province code over 15-minute sliding windows.

    Windows use the order start time and alert if they have at least five orders and a success rate
    below 80%. Late orders update their original windows and can raise or clear an alert. Orders
    are pre-aggregated per slide interval before being expanded to their three overlapping windows.
    """
    slide = floor_to_period("started_at", SLIDE_MINUTES * MINUTE).alias("slide")
    window = F.window("slide", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        slide_totals = aggregate_measures(
            filter_valid_start_time(
                extract_log_orders(repartition_if_few_splits(batch))
            ),
            "province_code",
            slide,
        )
        counts = slide_totals.select(
            window["start"].alias("window_start"), "province_code", "total", "success"
        )
        transaction.add(RATE_WINDOWS, counts)

    return start_transactional_stream(
        store, RATE_WINDOWS.name, records, write_batch, interval_seconds
    )
