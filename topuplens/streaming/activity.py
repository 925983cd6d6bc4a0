"""Streaming payer sessionization and province inactivity detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from topuplens.functions.numbers import MONEY_SUM
from topuplens.functions.times import MINUTE
from topuplens.operators.notices import (
    classify_records,
    is_order,
    extract_log_orders,
    may_match_service,
)
from topuplens.operators.scaling import repartition_if_few_splits
from topuplens.operators.sessions import (
    event_session_bounds,
    merge_across_midnight,
    merge_sessions,
    merge_within_dates,
    find_inactivity_gaps,
)
from topuplens.sinks.store import Store, Table, Transaction, partition_by_utc_date
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.streaming.runner import StreamJob, start_transactional_stream

SESSION_GAP_SECONDS = 10 * MINUTE
INACTIVITY_THRESHOLD_SECONDS = 30 * MINUTE

PAYER_SESSIONS = Table(
    "payer_sessions",
    "payer string, session_start timestamp, session_end timestamp, "
    f"total bigint, success bigint, money {MONEY_SUM}",
    date=partition_by_utc_date("session_start"),
    combine=lambda sessions: merge_within_dates(
        sessions, ["payer"], SESSION_GAP_SECONDS
    ),
)


def start_payer_sessions(
    records: DataFrame, store: Store, interval_seconds: float = BATCH_SECONDS
) -> StreamJob:
    """Start sessionizing orders by payer. An order opens a session, extends one, or merges two."""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        orders = extract_log_orders(repartition_if_few_splits(batch)).filter(
            isnotnull("payer")
        )
        order_sessions = orders.select(
            "payer", *event_session_bounds("arrived_at"), "total", "success", "money"
        )
        transaction.add(PAYER_SESSIONS, order_sessions)

    return start_transactional_stream(
        store, PAYER_SESSIONS.name, records, write_batch, interval_seconds
    )


def payer_sessions(store: Store) -> DataFrame:
    """Return all sessions, including open ones, merging those the table splits at midnight."""
    return merge_across_midnight(
        store.read(PAYER_SESSIONS), ["payer"], SESSION_GAP_SECONDS
    )


# An uninterrupted feed merges into a single row, and a province has at most 48 rows per day.
PROVINCE_ACTIVITY = Table(
    "province_activity",
    "province_code string, session_start timestamp, session_end timestamp",
    combine=lambda sessions: merge_sessions(
        sessions, ["province_code"], INACTIVITY_THRESHOLD_SECONDS
    ),
)
INACTIVITY_GAPS = Table(
    "silences",
    "province_code string, silent_since timestamp, province_name string, resumed_at timestamp",
)


def start_silence_watch(
    records: DataFrame,
    store: Store,
    provinces: DataFrame,
    interval_seconds: float = BATCH_SECONDS,
) -> StreamJob:
    """Start tracking gaps of over 30 minutes without an order for each province in ``provinces``.

    Gaps are measured in event time, using log timestamps. All other records are stored under a null
    province code so that they also advance it. A late order shortens or removes a stored gap.
    """
    known_provinces = provinces.select(
        col("province_code").alias("sender"), "province_code"
    )
    candidate_payload = when(may_match_service(), col("msg_value"))
    sender = when(is_order(), col("province_code")).alias("sender")

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        classified = classify_records(
            repartition_if_few_splits(batch).withColumn("msg_value", candidate_payload)
        )
        events = classified.select(sender, *event_session_bounds("arrived_at"))
        sender_sessions = merge_sessions(
            events, ["sender"], INACTIVITY_THRESHOLD_SECONDS
        )
        transaction.add(
            PROVINCE_ACTIVITY, sender_sessions.join(known_provinces, "sender", "left")
        )
        gaps = find_inactivity_gaps(
            transaction.read(PROVINCE_ACTIVITY),
            ["province_code"],
            INACTIVITY_THRESHOLD_SECONDS,
        )
        transaction.replace(INACTIVITY_GAPS, gaps.join(provinces, "province_code"))

    return start_transactional_stream(
        store, INACTIVITY_GAPS.name, records, write_batch, interval_seconds
    )
