"""Reconcile payment and recharge notices. Only their result code and request id are validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    unix_micros,
    when,
)

from topuplens.functions.numbers import amount, sum_money
from topuplens.functions.times import (
    MINUTE,
    timestamp_to_period,
    add_seconds,
    to_utc_date,
)
from topuplens.operators.notices import filter_successful

CONFIRMATION_WINDOW_SECONDS = 10 * MINUTE
# Payments are joined to recharges by fixed time slot. The slot length divides a day evenly.
SLOT_SECONDS = 6 * CONFIRMATION_WINDOW_SECONDS


def union_successful_notices(
    payments: DataFrame, recharges: DataFrame, *columns: str
) -> DataFrame:
    """Union the successful notices that have a request id, flagged with ``is_payment``.

    The inputs may be static or streaming.
    """

    def select_successful(notices: DataFrame, is_payment: bool) -> DataFrame:
        valid_notices = filter_successful(notices).filter(isnotnull("request_id"))
        return valid_notices.select(
            "request_id", lit(is_payment).alias("is_payment"), *columns
        )

    return select_successful(payments, True).unionByName(
        select_successful(recharges, False)
    )


def reconcile(payments: DataFrame, recharges: DataFrame) -> DataFrame:
    """Compare the paid and recharged amounts per request, after deduplicating notices.

    Both sides are unioned and aggregated instead of joined, so a hot key causes no row explosion.
    """
    is_payment = col("is_payment")
    fee = col("fee")
    status = (
        when(col("recharges") == 0, "paid_only")
        .when(col("payments") == 0, "recharged_only")
        .when(col("unreadable"), "amount_unreadable")
        .when(col("paid") != col("recharged"), "amount_differs")
        .otherwise("matched")
    )
    return (
        union_successful_notices(
            payments, recharges, "chargefee", "receive_notify_time"
        )
        .distinct()
        .withColumn("fee", amount(col("chargefee")))
        .groupBy("request_id")
        .agg(
            count_if(is_payment).alias("payments"),
            count_if(~is_payment).alias("recharges"),
            sum_money(when(is_payment, fee)).alias("paid"),
            sum_money(when(~is_payment, fee)).alias("recharged"),
            bool_or(fee.isNull()).alias("unreadable"),
        )
        .withColumn("status", status)
        .drop("unreadable")
    )


def fulfilment_delays(payments: DataFrame, recharges: DataFrame) -> DataFrame:
    """Summarize how many paid requests were recharged, and their delays, per payment date.

    The delay runs from a request's first payment notice to its first recharge notice. It is
    negative if the recharge was logged first.
    """
    is_payment = col("is_payment")
    logged_at = col("logged_at")
    paid_requests = (
        union_successful_notices(payments, recharges, "logged_at")
        .groupBy("request_id")
        .agg(
            F.min(when(is_payment, logged_at)).alias("paid_at"),
            F.min(when(~is_payment, logged_at)).alias("recharged_at"),
        )
        .filter(isnotnull("paid_at"))
    )
    delay_ms = (unix_micros("recharged_at") - unix_micros("paid_at")) / 1000
    return paid_requests.groupBy(to_utc_date("paid_at").alias("paid_date")).agg(
        count("*").alias("paid_requests"),
        count(delay_ms).alias("recharged"),
        count_if(delay_ms <= MINUTE * 1000).alias("within_1m"),
        count_if(delay_ms <= 10 * MINUTE * 1000).alias("within_10m"),
        avg(delay_ms).alias("avg_delay_ms"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


def time_slot(timestamp: Column | str) -> Column:
    """Return the index of the time slot that contains ``timestamp``."""
    return timestamp_to_period(timestamp, SLOT_SECONDS)


def build_confirmation_intervals(recharges: DataFrame) -> DataFrame:
    """Build the time intervals in which a payment for a request counts as confirmed.

    Recharges in the same ``CONFIRMATION_WINDOW_SECONDS`` period have overlapping intervals, so they
    are merged. Each interval is exploded to every ``slot`` it overlaps, which gives at most eight
    rows per request and slot, regardless of the number of notices.
    """
    slots = sequence(time_slot("confirmed_from"), time_slot("confirmed_until"))
    return (
        recharges.groupBy(
            "request_id", timestamp_to_period("logged_at", CONFIRMATION_WINDOW_SECONDS)
        )
        .agg(
            add_seconds(F.min("logged_at"), -CONFIRMATION_WINDOW_SECONDS).alias(
                "confirmed_from"
            ),
            add_seconds(F.max("logged_at"), CONFIRMATION_WINDOW_SECONDS).alias(
                "confirmed_until"
            ),
        )
        .withColumn("slot", explode(slots))
        .select("request_id", "slot", "confirmed_from", "confirmed_until")
    )


def sum_notices(payments: DataFrame) -> DataFrame:
    """Sum ``notices`` per ``request_id`` and ``paid_at``, dropping zero totals."""
    totals = payments.groupBy("request_id", "paid_at").agg(
        F.sum("notices").alias("notices")
    )
    return totals.filter(col("notices") != 0)


def filter_confirmed(payments: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the payments within any of their request's confirmation ``intervals``."""
    return _join_confirmation_intervals(payments, intervals, "left_semi")


def filter_unconfirmed(payments: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the payments outside all of their request's confirmation ``intervals``."""
    return _join_confirmation_intervals(payments, intervals, "left_anti")


def _join_confirmation_intervals(
    payments: DataFrame, intervals: DataFrame, how: str
) -> DataFrame:
    join_condition = (
        (col("payment.request_id") == col("span.request_id"))
        & (time_slot("paid_at") == col("slot"))
        & col("paid_at").between(col("confirmed_from"), col("confirmed_until"))
    )
    return payments.alias("payment").join(intervals.alias("span"), join_condition, how)
