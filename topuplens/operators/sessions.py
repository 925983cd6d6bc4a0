"""Sessionize events by inactivity timeout and find the gaps between sessions.

A session runs from ``session_start`` to ``session_end``. A single event is a zero-length session,
so the same merge logic both sessionizes events and combines sessions from different batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead

from topuplens.functions.times import DAY, timestamp_to_period, add_seconds
from topuplens.operators.kpi import measure_sums


def event_session_bounds(time_col: str) -> list[Column]:
    """Return the start and end columns of a single-event session."""
    return [col(time_col).alias("session_start"), col(time_col).alias("session_end")]


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap_seconds`` apart.

    KPI measures are summed. Sessions that start in the same ``gap_seconds`` bucket always merge,
    so they are pre-aggregated before the shuffle. The window then processes one row per bucket,
    even for a hot key.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *measure_sums(sessions),
    ]
    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = col("session_start") > col("reach")
    return (
        sessions.groupBy(
            *keys, timestamp_to_period("session_start", gap_seconds).alias("bucket")
        )
        .agg(*session_aggs)
        .withColumn(
            "reach",
            add_seconds(F.max("session_end").over(preceding_window), gap_seconds),
        )
        .withColumn("session_no", count_if(is_new_session).over(bucket_window))
        .groupBy(*keys, "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def merge_within_dates(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Apply :func:`merge_sessions` within each date, so dates can be stored separately."""
    dated_sessions = sessions.withColumn(
        "date_no", timestamp_to_period("session_start", DAY)
    )
    return merge_sessions(dated_sessions, [*keys, "date_no"], gap_seconds).drop(
        "date_no"
    )


def merge_across_midnight(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge the output of :func:`merge_within_dates` across date boundaries.

    Only sessions near midnight are shuffled.
    """
    padded_start_date = timestamp_to_period(
        add_seconds("session_start", -gap_seconds), DAY
    )
    padded_end_date = timestamp_to_period(add_seconds("session_end", gap_seconds), DAY)
    is_near_midnight = padded_start_date != padded_end_date
    merged_sessions = merge_sessions(
        sessions.filter(is_near_midnight), keys, gap_seconds
    )
    return sessions.filter(~is_near_midnight).unionByName(merged_sessions)


def find_inactivity_gaps(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return the inactivity gaps after merged sessions, from ``silent_since`` to ``resumed_at``.

    A key's last session produces an open-ended gap (null ``resumed_at``) once any key has
    activity more than ``gap_seconds`` after that session ends.
    """
    session_window = Window.partitionBy(*keys).orderBy("session_start")
    max_event_time = sessions.agg(F.max("session_end")).scalar()
    return sessions.select(
        *keys,
        col("session_end").alias("silent_since"),
        lead("session_start").over(session_window).alias("resumed_at"),
    ).filter(add_seconds("silent_since", gap_seconds) < max_event_time)
