"""Forecast a week of hourly order volume per province from the preceding four weeks.

The baseline is the historical mean for each hour of the week. The forecast makes two adjustments.
First, it shrinks that noisy mean towards the province's daily curve times the nationwide weekday
seasonality, according to the week-to-week variance. Second, it rescales each weekday to a robust
nationwide trend, which tracks growth and ignores a single outlier day.
"""

from __future__ import annotations

import math
import statistics

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.functions.times import DAY, HOUR, WEEK, timestamp_to_period
from topuplens.operators.trends import hour_start, aggregate_hourly
from topuplens.workspace import materialize

HISTORY_WEEKS = 4
MAX_WEEKLY_GROWTH = 0.15
# Minimum weeks with orders for a robust median. Weekdays with fewer get no trend adjustment.
MIN_TREND_WEEKS = 3
_HOURS_PER_WEEK = WEEK // HOUR


def get_latest_week_start(notices: DataFrame) -> int | None:
    """Return the first epoch hour of the seven-day period ending on the latest arrival date."""
    (last_date,) = notices.agg(timestamp_to_period(F.max("logged_at"), DAY)).first()
    return None if last_date is None else (last_date - 6) * 24


def forecast_week(
    hourly_counts: DataFrame, provinces: DataFrame, first_hour: int
) -> DataFrame:
    """Return ``baseline`` and ``forecast`` for each province and ``hour_no`` of the week.

    ``hourly_counts`` holds orders per province and hour. Only hours before ``first_hour`` are used.
    """
    hour_offset = col("hour_no") - first_hour
    slot = col("slot")
    baseline = col("baseline")
    smoothed = col("smooth")
    weekday = integer_divide(slot, 24).cast("int")
    history = (
        hourly_counts.filter(hour_offset.between(-HISTORY_WEEKS * _HOURS_PER_WEEK, -1))
        .join(provinces, "province_code", "left_semi")
        .withColumn("slot", pmod(hour_offset, lit(_HOURS_PER_WEEK)))
        .withColumn("age", -floor(hour_offset / _HOURS_PER_WEEK))
    )
    daily_counts = history.groupBy(weekday, "age").sum("total").collect()
    seasonality, trend = _weekday_factors(
        {(day, age): orders for day, age, orders in daily_counts}
    )

    moments = history.groupBy("province_code", "slot").agg(
        (F.sum("total") / HISTORY_WEEKS).alias("baseline"),
        (F.sum(col("total") ** 2) / HISTORY_WEEKS).alias("mean_square"),
    )
    province_window = Window.partitionBy("province_code")
    daily_curve = avg(baseline).over(Window.partitionBy("province_code", slot % 24))
    variance = F.sum(col("mean_square") - baseline**2).over(province_window) / (
        HISTORY_WEEKS - 1
    )
    squared_error = F.sum((baseline - smoothed) ** 2).over(province_window)
    shrinkage = least(lit(1.0), try_divide(variance, squared_error))
    shrunk_mean = greatest(lit(0.0), baseline + shrinkage * (smoothed - baseline))
    return (
        provinces.withColumn(
            "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
        )
        .join(moments, ["province_code", "slot"], "left")
        .fillna(0.0, ["baseline", "mean_square"])
        .withColumn("smooth", daily_curve * lit(seasonality)[weekday])
        .withColumn("forecast", shrunk_mean * lit(trend)[weekday])
        .withColumn("hour_no", slot.cast("bigint") + first_hour)
        .select("province_code", "hour_no", "baseline", "forecast")
    )


def _weekday_factors(
    daily_counts: dict[tuple[int, int], int],
) -> tuple[list[float], list[float]]:
    """Compute weekday seasonality and trend from nationwide counts by (weekday, age in weeks)."""
    log_ratios = [
        math.log(orders / daily_counts[weekday, age + 1])
        for (weekday, age), orders in daily_counts.items()
        if (weekday, age + 1) in daily_counts
    ]
    growth = max(
        -MAX_WEEKLY_GROWTH,
        min(MAX_WEEKLY_GROWTH, statistics.median(log_ratios or [0.0])),
    )
    seasonality, trend = [], []
    for weekday in range(7):
        history = {
            age: orders for (day, age), orders in daily_counts.items() if day == weekday
        }
        projected = [orders * math.exp(growth * age) for age, orders in history.items()]
        total = sum(history.values())
        seasonality.append(7 * total / sum(daily_counts.values()) if total else 0.0)
        has_trend = len(history) >= MIN_TREND_WEEKS
        trend.append(
            statistics.median(projected) * HISTORY_WEEKS / total if has_trend else 1.0
        )
    return seasonality, trend


def backtest_week(
    orders: DataFrame, provinces: DataFrame, first_hour: int | None
) -> DataFrame:
    """Return a week's forecast with ``actual`` counts, or no rows if ``first_hour`` is None."""
    if first_hour is None:
        provinces = provinces.filter(lit(False))
        first_hour = 0
    hourly_counts = materialize(
        aggregate_hourly(orders, "province_code").select(
            "province_code", "hour_no", "total"
        )
    )
    return (
        forecast_week(hourly_counts, provinces, first_hour)
        .join(hourly_counts, ["province_code", "hour_no"], "left")
        .withColumn("actual", zeroifnull("total"))
        .select("province_code", hour_start(), "actual", "baseline", "forecast")
    )
