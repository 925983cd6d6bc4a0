"""Time series KPIs: running totals, rollups, period-over-period comparisons and outage episodes.

Orders are pre-aggregated into time buckets. Window functions therefore run over buckets, whose
count scales with the time range rather than the order volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.functions.numbers import as_money, safe_divide
from topuplens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    format_day,
    timestamp_to_period,
    floor_to_period,
    period_to_timestamp,
    to_utc_date,
)
from topuplens.operators.kpi import (
    DEFAULT_TOP_N,
    avg_ms,
    measure_sums,
    success_by_province_name,
    rank_province_names,
    success_rate,
    aggregate_measures,
    with_province_name,
)
from topuplens.operators.notices import filter_successful, filter_valid_start_time
from topuplens.workspace import materialize

_MINUTES_PER_DAY = DAY // MINUTE
_HOURS_PER_WEEK = WEEK // HOUR


def aggregate_hourly(orders: DataFrame, *keys: str) -> DataFrame:
    """Sum measures by ``keys`` and ``hour_no``, the order start time in hours since the epoch."""
    return aggregate_measures(
        filter_valid_start_time(orders),
        *keys,
        timestamp_to_period("started_at", HOUR).alias("hour_no"),
    )


def hour_start() -> Column:
    """Convert ``hour_no`` to the timestamp at the start of that hour."""
    return period_to_timestamp("hour_no", HOUR).alias("hour_start")


def consecutive_hours_id(*keys: str) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive ``hour_no`` values within a key."""
    return col("hour_no") - row_number().over(
        Window.partitionBy(*keys).orderBy("hour_no")
    )


def _aggregate_daily_by_province(orders: DataFrame) -> DataFrame:
    return aggregate_measures(
        filter_valid_start_time(orders),
        "province_code",
        to_utc_date("started_at").alias("date"),
    )


def running_totals(orders: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Compute each day's running totals after every batch that contains orders for that day."""
    batches = aggregate_measures(
        orders, "day", floor_to_period("arrived_at", batch_seconds).alias("batch_start")
    )
    running_window = Window.partitionBy("day").orderBy("batch_start")
    return batches.select(
        "day",
        "batch_start",
        col("total").alias("added"),
        F.sum("total").over(running_window).alias("total"),
        F.sum("success").over(running_window).alias("success"),
        as_money(F.sum("money").over(running_window)).alias("money"),
        F.sum("times_ms").over(running_window).alias("times_ms"),
    )


def minute_series(orders: DataFrame) -> DataFrame:
    """Build a gap-filled per-minute series for each date that has orders.

    Includes the day's cumulative amount and a trailing 15-minute success rate. Each date is a
    separate window partition, padded with the last minutes of the previous date so that the
    trailing rate spans midnight.
    """
    lookback_minutes = 14
    minute_no = col("minute_no")
    midnight = col("midnight")
    minute_totals = materialize(
        aggregate_measures(
            filter_valid_start_time(orders),
            timestamp_to_period("started_at", MINUTE).alias("minute_no"),
        )
    )
    minutes = sequence(midnight - lookback_minutes, midnight + (_MINUTES_PER_DAY - 1))
    minute_spine = (
        minute_totals.select(
            (floor(minute_no / _MINUTES_PER_DAY) * _MINUTES_PER_DAY).alias("midnight")
        )
        .distinct()
        .withColumn("minute_no", explode(minutes))
    )
    running_window = Window.partitionBy("midnight").orderBy("minute_no")
    trailing_window = running_window.rowsBetween(-lookback_minutes, Window.currentRow)
    is_within_day = minute_no >= midnight
    return (
        minute_spine.join(minute_totals, "minute_no", "left")
        .select(
            is_within_day.alias("today"),
            period_to_timestamp(minute_no, MINUTE).alias("minute_start"),
            zeroifnull("total").alias("total"),
            zeroifnull("success").alias("success"),
            as_money("money").alias("money"),
            as_money(
                F.sum(when(is_within_day, col("money"))).over(running_window)
            ).alias("money_today"),
            safe_divide(
                F.sum("success").over(trailing_window),
                F.sum("total").over(trailing_window),
            ).alias("rate_15m"),
        )
        .filter("today")
        .drop("today")
    )


def week_month_rollup(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up weekly and monthly KPIs by province name. Nationwide totals have a null name."""
    periods = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in ("week", "month")
    ]
    keys = ["period", "period_start", "province_name"]
    return (
        with_province_name(_aggregate_daily_by_province(orders), provinces)
        .select("*", inline(array(*periods)))
        .groupingSets([keys, keys[:2]], *keys)
        .agg(*measure_sums(orders))
        .select(*keys, "total", "success", "money", success_rate(), avg_ms())
    )


def week_over_week(orders: DataFrame) -> DataFrame:
    """Compare each hour's KPIs with the same hour one week earlier."""
    prior_week_window = (
        Window.partitionBy(pmod("hour_no", lit(_HOURS_PER_WEEK)))
        .orderBy("hour_no")
        .rangeBetween(-_HOURS_PER_WEEK, -_HOURS_PER_WEEK)
    )
    return (
        aggregate_hourly(orders)
        .select("*", success_rate())
        .select(
            hour_start(),
            "total",
            "money",
            "success_rate",
            zeroifnull(F.max("total").over(prior_week_window)).alias("prior_total"),
            as_money(F.max("money").over(prior_week_window)).alias("prior_money"),
            F.max("success_rate").over(prior_week_window).alias("prior_rate"),
        )
        .withColumn("total_ratio", safe_divide("total", "prior_total"))
        .withColumn("money_ratio", safe_divide("money", "prior_money"))
    )


def rank_movement(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compare each province name's daily rank with its rank on the previous calendar day."""
    prior_day_window = (
        Window.partitionBy("province_name")
        .orderBy(unix_date(to_date("day", "yyyyMMdd")))
        .rangeBetween(-1, -1)
    )
    is_top = col("place") <= DEFAULT_TOP_N
    was_top = col("previous_place") <= DEFAULT_TOP_N
    movement = (
        when(is_top & was_top, "stayed")
        .when(is_top, "entered")
        .when(was_top, "left")
        .otherwise("outside")
    )
    return (
        rank_province_names(
            success_by_province_name(filter_valid_start_time(orders), provinces),
            places=None,
        )
        .withColumn("previous_place", F.max("place").over(prior_day_window))
        .withColumn("places_gained", col("previous_place") - col("place"))
        .withColumn("top_ten", movement)
    )


def decompose_rate_change(orders: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in the nationwide success rate by province code.

    ``rate_effect`` comes from the change in a code's own rate and ``mix_effect`` from the change
    in its traffic share. Each is weighted by the other factor's two-day mean, so there is no
    residual. A code that is missing on one of the days uses its rate from the other day.
    """
    date_window = Window.partitionBy("date")
    day_offset = col("age")
    day_pairs = (
        _aggregate_daily_by_province(orders)
        .select(
            "*",
            success_rate(),
            safe_divide("total", F.sum("total").over(date_window)).alias("share"),
        )
        .withColumn("age", explode(lit([0, 1])))
        .groupBy("province_code", date_add("date", day_offset).alias("date"))
        .agg(
            F.sum(when(day_offset == 0, col("share")).otherwise(0)).alias("share"),
            F.sum(when(day_offset == 1, col("share")).otherwise(0)).alias("old_share"),
            min_by("success_rate", day_offset).alias("rate"),
            max_by("success_rate", day_offset).alias("old_rate"),
        )
    )
    share, old_share, rate, old_rate = map(
        col, ("share", "old_share", "rate", "old_rate")
    )
    both_days_have_orders = (
        least(F.max(share).over(date_window), F.max(old_share).over(date_window)) > 0
    )
    return (
        day_pairs.withColumn("comparable", both_days_have_orders)
        .filter("comparable")
        .select(
            format_day("date").alias("day"),
            "province_code",
            ((rate - old_rate) * (share + old_share) / 2).alias("rate_effect"),
            ((share - old_share) * (rate + old_rate) / 2).alias("mix_effect"),
        )
    )


def payer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly payer retention, with cohorts based on the week of the first successful order."""
    week = trunc(to_utc_date("started_at"), "week").alias("week")
    payer_weeks = aggregate_measures(
        filter_successful(orders).filter(isnotnull("payer")), "payer", week
    )
    weeks_later = integer_divide(date_diff("week", "cohort_week"), 7).alias(
        "weeks_later"
    )
    cohort_size = F.max("payers").over(Window.partitionBy("cohort_week"))
    return (
        payer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("payer"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("payers"), *measure_sums(payer_weeks))
        .withColumn("retention", safe_divide("payers", cohort_size))
        .select("cohort_week", "weeks_later", "payers", "success", "money", "retention")
    )


def outage_episodes(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find runs of consecutive outage hours per province code.

    An outage hour has at least ``min_orders`` orders and a success rate below 50%.
    """
    total, success = col("total"), col("success")
    return (
        aggregate_hourly(orders, "province_code")
        .filter((total >= min_orders) & (success * 2 < total))
        .withColumn("run", consecutive_hours_id("province_code"))
        .groupBy("province_code", "run")
        .agg(
            period_to_timestamp(F.min("hour_no"), HOUR).alias("episode_start"),
            period_to_timestamp(F.max("hour_no") + 1, HOUR).alias("episode_end"),
            count("*").cast("int").alias("hours"),
            F.sum(total).alias("total"),
            F.sum(total - success).alias("failures"),
            F.min(success / total).alias("worst_rate"),
        )
        .drop("run")
    )


def smoothed_success_rate(orders: DataFrame, weight: float = 0.2) -> DataFrame:
    """Exponentially smooth the hourly success rate per province code, skipping empty hours.

    With ``decay = 1 - weight``, the recurrence ``s[i] = weight * r[i] + decay * s[i-1]`` equals
    ``decay**i`` times a running sum of ``weight * r[k] / decay**k``, computed over a window. The
    series is split into blocks so that the sum restarts before ``decay**k`` underflows. Each block
    is seeded with the last value of the previous one; older blocks have a weight below 1e-200.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_size = math.ceil(-200 / math.log10(decay))
    row_no = col("row_no")
    block_offset = row_no % block_size
    cumulative_decay = F.pow(decay, block_offset)

    province_window = Window.partitionBy("province_code").orderBy("hour_no")
    block_window = Window.partitionBy(
        "province_code", integer_divide(row_no, block_size)
    ).orderBy("hour_no")
    scaled_rate = (
        when(row_no == 0, 1.0).otherwise(weight)
        * col("success_rate")
        / cumulative_decay
    )
    block_end_value = when(block_offset == block_size - 1, col("lap_value"))
    prior_block_value = last(block_end_value, ignorenulls=True).over(
        province_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        aggregate_hourly(orders, "province_code")
        .select(
            "*",
            success_rate(),
            (row_number().over(province_window) - 1).alias("row_no"),
        )
        .withColumn(
            "lap_value", cumulative_decay * F.sum(scaled_rate).over(block_window)
        )
        .withColumn(
            "smoothed",
            col("lap_value") + zeroifnull(prior_block_value) * cumulative_decay * decay,
        )
        .withColumn("baseline", lag("smoothed").over(province_window))
        .select("province_code", hour_start(), "success_rate", "baseline", "smoothed")
    )
