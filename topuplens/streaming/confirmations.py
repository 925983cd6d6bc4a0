"""Streaming report of payments not confirmed by a successful recharge within ten minutes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from topuplens.functions.times import (
    format_day,
    period_to_timestamp,
    add_seconds,
    to_utc_date,
)
from topuplens.operators.payments import (
    CONFIRMATION_WINDOW_SECONDS,
    SLOT_SECONDS,
    union_successful_notices,
    filter_confirmed,
    build_confirmation_intervals,
    time_slot,
    sum_notices,
    filter_unconfirmed,
)
from topuplens.sinks.store import Store, Table, Transaction, partition_by_utc_date
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.streaming.runner import StreamJob, start_transactional_stream
from topuplens.workspace import cached

CONFIRMATION_INTERVALS = Table(
    "confirmed_spans",
    "request_id string, slot bigint, confirmed_from timestamp, confirmed_until timestamp",
    date=lambda: format_day(to_utc_date(period_to_timestamp("slot", SLOT_SECONDS))),
)
# A payment is retracted by appending a row with its notice count negated.
UNCONFIRMED_PAYMENTS = Table(
    "unconfirmed_payments",
    "request_id string, paid_at timestamp, notices bigint",
    date=partition_by_utc_date("paid_at"),
    combine=sum_notices,
)


class _SlotPartitions(NamedTuple):
    """Time slots and the date partitions that contain them."""

    dates: set[str]
    slots: set[int]


def start_payment_watch(
    payments: DataFrame,
    recharges: DataFrame,
    store: Store,
    interval_seconds: float = BATCH_SECONDS,
) -> StreamJob:
    """Start matching payments to recharges, regardless of arrival order or lateness.

    A stream-stream outer join would need a watermark, which drops late rows and leaves the latest
    ones pending. Instead, an unmatched payment is reported immediately and retracted when its
    recharge arrives. Each batch writes only its own changes. It reads stored recharges only for
    its payments' hourly slots, and pending payments only for its recharges' hourly slots.
    """
    is_payment = col("is_payment")

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        with cached(batch):
            batch_payments = batch.filter(is_payment).select(
                "request_id", col("logged_at").alias("paid_at"), lit(1).alias("notices")
            )
            batch_recharges = batch.filter(~is_payment)
            payment_partitions, interval_partitions = _collect_dates_and_slots(batch)

            # Only existing intervals need the semi join, so read them before appending new ones.
            existing_intervals = _filter_to_batch_requests(
                transaction.read(CONFIRMATION_INTERVALS, payment_partitions.dates),
                batch_payments,
            )
            new_intervals = transaction.add(
                CONFIRMATION_INTERVALS, build_confirmation_intervals(batch_recharges)
            ).read()
            intervals = existing_intervals.unionByName(new_intervals).filter(
                col("slot").isin(payment_partitions.slots)
            )
            unconfirmed = filter_unconfirmed(sum_notices(batch_payments), intervals)

            stored_payments = transaction.read(
                UNCONFIRMED_PAYMENTS, interval_partitions.dates
            )
            pending = _filter_to_batch_requests(
                stored_payments.filter(_is_paid_in_slots(interval_partitions.slots)),
                batch_recharges,
            )
            confirmed = filter_confirmed(pending, new_intervals)
            retractions = confirmed.withColumn("notices", -col("notices"))
            transaction.add(UNCONFIRMED_PAYMENTS, unconfirmed.unionByName(retractions))

    notices = union_successful_notices(payments, recharges, "logged_at")
    return start_transactional_stream(
        store, UNCONFIRMED_PAYMENTS.name, notices, write_batch, interval_seconds
    )


def _collect_dates_and_slots(
    notices: DataFrame,
) -> tuple[_SlotPartitions, _SlotPartitions]:
    """Collect the dates and hourly slots of payments and of confirmation intervals in one pass.

    The result size is bounded by the time range. Dates are computed per slot, not per notice.
    """
    event_time = col("logged_at")
    is_payment = col("is_payment")
    first_slot, last_slot = (
        time_slot(
            when(is_payment, event_time).otherwise(add_seconds(event_time, seconds))
        )
        for seconds in (-CONFIRMATION_WINDOW_SECONDS, CONFIRMATION_WINDOW_SECONDS)
    )
    slots_df = (
        notices.select(is_payment, first_slot.alias("first"), last_slot.alias("last"))
        .distinct()
        .withColumn("slot", explode(sequence("first", "last")))
        .select(is_payment, CONFIRMATION_INTERVALS.folder_date(), "slot")
    )
    payment_partitions = _SlotPartitions(set(), set())
    interval_partitions = _SlotPartitions(set(), set())
    for is_payment_slot, date, slot in slots_df.collect():
        partitions = payment_partitions if is_payment_slot else interval_partitions
        partitions.dates.add(date)
        partitions.slots.add(slot)
    return payment_partitions, interval_partitions


def _is_paid_in_slots(slots: set[int]) -> Column:
    """Check whether a payment falls in ``slots``, with bounds for Parquet predicate pushdown."""
    bounds = (min(slots, default=0), max(slots, default=0) + 1)
    start, end = (
        period_to_timestamp(lit(slot).cast("long"), SLOT_SECONDS) for slot in bounds
    )
    return col("paid_at").between(start, end) & time_slot("paid_at").isin(slots)


def _filter_to_batch_requests(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Semi-join stored rows to the batch's request IDs. A small batch filters them pre-shuffle."""
    return stored.join(batch.select("request_id").distinct(), "request_id", "left_semi")
