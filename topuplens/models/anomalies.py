"""Detect anomalies in volume, success rate, money and duration, per province and nationally.

Each province code, and the nation as a whole, gets a baseline and variance per metric from
historical orders. Province baselines use the national baseline as a prior, so sparse or new codes
can be scored too. Each hour of live arrivals, with or without orders, then gets a z-score. Its
variance combines a sampling term, which shrinks as the hour's order count grows, and a tolerance,
which doesn't. Without the tolerance, any small drift would be significant in a very large province.

National volume is compared with history. Province volume is adjusted for the current
``traffic_level``: if all traffic halves, a single national interval is reported, and a province is
flagged only if it deviates from that trend.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    dayofmonth,
    exp,
    explode,
    greatest,
    grouping,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    ln,
    median,
    percentile,
    pmod,
    sequence,
    sqrt,
    struct,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from topuplens.functions.numbers import safe_divide
from topuplens.functions.times import (
    HOUR,
    timestamp_to_period,
    period_to_timestamp,
    to_utc_date,
)
from topuplens.operators.scaling import broadcast_if_small
from topuplens.operators.trends import consecutive_hours_id
from topuplens.workspace import materialize

NATIONAL_SCOPE = "nation"
PROVINCE_SCOPE = "province"
# Minimum absolute z-score to include an hour, and minimum combined score to report an interval.
HOUR_THRESHOLD = 2.0
INTERVAL_THRESHOLD = 4.5

# Retries come in bursts, so counts vary more than independent orders would.
_OVERDISPERSION = 1.5
# Prior weight in orders. Shrinks a code's baselines toward the national ones, and its hourly rates
# toward its overall rate.
_PRIOR_ORDERS = 20
# A historical hour is an outage if successes fall short by more than this many standard deviations.
_OUTAGE_SCORE = 3
# Tolerated drift: relative for volume, money and duration, absolute for the success rate.
_TOLERANCE = {"volume": 0.15, "success_rate": 0.03, "money": 0.10, "duration": 0.10}
# Weekdays are day types 0-6. The first of the month, when prepaid balances are topped up, is 7.
_FIRST_OF_MONTH = 7


class Baselines(NamedTuple):
    """Fitted baselines: a profile row per code and hour of day, and a volume factor per day type.

    ``level`` is the expected traffic as a multiple of the profile's traffic.
    """

    profile: DataFrame
    day_factors: list[float]
    level: float = 1.0


def _is_national_scope() -> Column:
    return col("code.scope") == NATIONAL_SCOPE


def _date() -> Column:
    return to_utc_date(period_to_timestamp("hour_no", HOUR))


def _day_type() -> Column:
    date = _date()
    return when(dayofmonth(date) == 1, _FIRST_OF_MONTH).otherwise(weekday(date))


def _hour_of_day() -> Column:
    return pmod("hour_no", lit(24)).cast("int").alias("hour_of_day")


def _aggregate_by_arrival_hour(orders: DataFrame) -> DataFrame:
    """Aggregate orders by arrival hour and ``code``, a struct used as a null-safe join key."""
    money = col("money").cast("double")
    log_ms = ln(greatest("times_ms", lit(1)))
    measures = {
        "total": col("total"),
        "success": col("success"),
        "money": money,
        "money_squares": money * money,
        "log_ms": log_ms,
        "log_ms_squares": log_ms * log_ms,
    }
    hourly = orders.groupBy(
        "province_code", timestamp_to_period("arrived_at", HOUR).alias("hour_no")
    ).agg(
        *(F.sum(value).alias(name) for name, value in measures.items()),
        unix_seconds(F.min("arrived_at")).alias("first_second"),
        unix_seconds(F.max("arrived_at")).alias("last_second"),
    )
    scope = when(grouping("province_code") == 1, NATIONAL_SCOPE).otherwise(
        PROVINCE_SCOPE
    )
    keys = ["hour_no", "province_code"]
    with_national_totals = hourly.groupingSets([keys, ["hour_no"]], *keys).agg(
        scope.alias("scope"),
        *(F.sum(name).alias(name) for name in measures),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )
    keyed = with_national_totals.withColumn("code", struct("scope", "province_code"))
    return materialize(keyed.drop("scope", "province_code"))


def _with_non_outage_counts(hourly: DataFrame) -> DataFrame:
    """Add ``calm_total`` and ``calm_success``, the counts with outage hours set to zero.

    Past outages would lower the baseline success rate and inflate the scores of normal hours.
    """
    code_window = Window.partitionBy("code")
    total, rate = col("total"), col("rate")
    is_healthy = col("success") >= total * rate - _OUTAGE_SCORE * sqrt(
        total * rate * (1 - rate)
    )
    counts = {
        f"calm_{n}": when(is_healthy, col(n)).otherwise(0) for n in ("total", "success")
    }
    code_rate = F.sum("success").over(code_window) / F.sum(total).over(code_window)
    return hourly.withColumn("rate", code_rate).withColumns(counts)


def fit_baselines(
    orders: DataFrame, recent_orders: DataFrame | None = None
) -> Baselines:
    """Fit baselines for every code from historical orders.

    If ``orders`` covers only part of current traffic, ``recent_orders`` calibrates the level.
    """
    hourly = _with_non_outage_counts(_aggregate_by_arrival_hour(orders))
    national = hourly.filter(_is_national_scope())
    day_type_totals = (
        national.groupBy(_day_type().alias("kind"))
        .agg(F.sum("total").alias("orders"), count_distinct(_date()).alias("dates"))
        .collect()
    )
    n_dates = sum(row.dates for row in day_type_totals) or 1
    daily_orders = sum(row.orders for row in day_type_totals) / n_dates
    factors = {
        row.kind: row.orders / row.dates / daily_orders for row in day_type_totals
    }

    moments = ("money", "money_squares", "log_ms", "log_ms_squares")
    national_means = national.agg(
        ((F.sum("calm_success") + 1) / (F.sum("calm_total") + 2)).alias("calm_success"),
        *(safe_divide(F.sum(name), F.sum("success")).alias(name) for name in moments),
    ).first()

    def smoothed_mean(column: str, count_column: str = "success") -> Column:
        prior = lit(national_means[column]).cast("double") * _PRIOR_ORDERS
        return (F.sum(column) + prior) / (F.sum(count_column) + _PRIOR_ORDERS)

    code_baselines = (
        hourly.groupBy("code")
        .agg(
            smoothed_mean("calm_success", count_column="calm_total").alias(
                "overall_rate"
            ),
            smoothed_mean("money").alias("usual_money"),
            (smoothed_mean("money_squares") - smoothed_mean("money") ** 2).alias(
                "money_variance"
            ),
            smoothed_mean("log_ms").alias("usual_log_ms"),
            (smoothed_mean("log_ms_squares") - smoothed_mean("log_ms") ** 2).alias(
                "log_ms_variance"
            ),
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    )
    by_hour = hourly.groupBy("code", _hour_of_day()).agg(
        F.sum("total").alias("seen"),
        F.sum("calm_total").alias("tried"),
        F.sum("calm_success").alias("passed"),
    )
    total, attempts, successes = map(zeroifnull, ("seen", "tried", "passed"))
    baseline_rate = (successes + _PRIOR_ORDERS * col("overall_rate")) / (
        attempts + _PRIOR_ORDERS
    )
    profile = (
        code_baselines.join(by_hour, ["code", "hour_of_day"], "left")
        .withColumns(
            {"usual_orders": (total + 1) / n_dates, "usual_rate": baseline_rate}
        )
        .drop("seen", "tried", "passed", "overall_rate")
    )
    day_factors = [
        factors.get(day_type, 1.0) for day_type in range(_FIRST_OF_MONTH + 1)
    ]
    baselines = Baselines(materialize(profile), day_factors)
    if recent_orders is None:
        return baselines
    recent = _join_baselines(recent_orders, baselines).filter(_is_national_scope())
    levels = (
        recent.groupBy(_date())
        .agg(_relative_volume().alias("level"))
        .filter("level > 0")
    )
    return baselines._replace(level=levels.agg(median("level")).first()[0] or 1.0)


def _build_hour_spine(hourly: DataFrame, baselines: Baselines) -> DataFrame:
    """Generate every hour from the first order to the last, with an ``exposure`` volume factor."""
    start, end = hourly.agg(F.min("first_second"), F.max("last_second") + 1).first()
    start = start or 0
    end = end or 0
    hour_start = col("hour_no") * HOUR
    overlap_seconds = least(hour_start + HOUR, lit(end)) - greatest(
        hour_start, lit(start)
    )
    exposure = (
        overlap_seconds
        / HOUR
        * lit(baselines.day_factors)[_day_type()]
        * baselines.level
    )
    spine = hourly.sparkSession.range(start // HOUR, (end - 1) // HOUR + 1).toDF(
        "hour_no"
    )
    return spine.select("hour_no", _hour_of_day(), exposure.alias("exposure"))


def _join_baselines(orders: DataFrame, baselines: Baselines) -> DataFrame:
    """Join each code's hourly aggregates to its baselines over the observed time range.

    A code without history has rows only for hours with orders. It falls back to the national
    baselines, except that its expected volume is zero.
    """
    hourly = _aggregate_by_arrival_hour(orders)
    known_codes = (
        baselines.profile.join(
            broadcast_if_small(_build_hour_spine(hourly, baselines)), "hour_of_day"
        )
        .join(hourly, ["code", "hour_no"], "left")
        .fillna(0, ["total", "success"])
        .withColumn("usual_orders", col("usual_orders") * col("exposure"))
    )
    national_profile = baselines.profile.filter(_is_national_scope()).drop(
        "code", "usual_orders"
    )
    new_codes = (
        hourly.join(baselines.profile, "code", "left_anti")
        .select("*", _hour_of_day(), lit(0.0).alias("usual_orders"))
        .join(broadcast(national_profile), "hour_of_day")
    )
    return materialize(known_codes.unionByName(new_codes, allowMissingColumns=True))


def _score_struct(
    metric: str,
    observed: Column,
    expected: Column,
    *,
    distance: Column,
    sampling_variance: Column,
    tolerance_scale: Column | float = 1.0,
) -> Column:
    stddev = sqrt(sampling_variance + (_TOLERANCE[metric] * tolerance_scale) ** 2)
    return struct(
        lit(metric).alias("metric"),
        observed.cast("double").alias("observed"),
        expected.alias("expected"),
        (distance / stddev).alias("score"),
    )


def _volume_score() -> Column:
    """Score order volume using the Anscombe transform, which stabilizes the variance of counts.

    A province's expected range lies between the daily median level and the hourly national level.
    """
    total = col("total")
    baseline = col("usual_orders")
    levels = "median_level", "hour_level"
    clamped = least(
        greatest(total, baseline * least(*levels)), baseline * greatest(*levels)
    )
    expected = when(_is_national_scope(), baseline).otherwise(clamped)
    return _score_struct(
        "volume",
        total,
        expected,
        distance=2 * (sqrt(total + 0.375) - sqrt(expected + 0.375)),
        sampling_variance=lit(_OVERDISPERSION),
        tolerance_scale=sqrt(expected),
    )


def _rate_score() -> Column:
    """Score the success rate on the arcsine scale.

    One pseudo-observation at the baseline prevents extreme scores from small samples.
    """
    baseline = col("usual_rate")
    smoothed_rate = (col("success") + baseline) / (col("total") + 1)
    return _score_struct(
        "success_rate",
        safe_divide("success", "total"),
        baseline,
        distance=2 * (asin(sqrt(smoothed_rate)) - asin(sqrt(baseline))),
        sampling_variance=safe_divide(lit(_OVERDISPERSION), "total"),
        tolerance_scale=1 / sqrt(baseline * (1 - baseline) + 0.01),
    )


def _money_score() -> Column:
    """Score the mean amount per successful order on the log scale."""
    mean = safe_divide("money", "success")
    baseline = col("usual_money")
    min_amount = lit(0.01)
    return _score_struct(
        "money",
        mean,
        baseline,
        distance=ln(greatest(mean, min_amount) / greatest(baseline, min_amount)),
        sampling_variance=safe_divide("money_variance", col("success") * baseline**2),
    )


def _duration_score() -> Column:
    """Score the mean log duration, smoothed with one pseudo-observation at the baseline."""
    success = col("success")
    mean = safe_divide("log_ms", "success")
    baseline = col("usual_log_ms")
    return _score_struct(
        "duration",
        exp(mean),
        exp(baseline),
        distance=(mean - baseline) * success / (success + 1),
        sampling_variance=safe_divide("log_ms_variance", success),
    )


def _relative_volume() -> Column:
    """Return the ratio of a group's order count to its baseline."""
    return safe_divide(F.sum("total"), F.sum("usual_orders"))


def _with_traffic_levels(hourly: DataFrame) -> DataFrame:
    """Add the national ``hour_level``, the national daily ``traffic_level`` and ``median_level``.

    ``median_level`` is the median of the provinces' daily levels, weighted by baseline volume. It
    is robust to an outage in a single large province.
    """
    with_date = hourly.withColumn("date", _date())
    national = with_date.filter(_is_national_scope())
    by_hour = national.groupBy("hour_no").agg(_relative_volume().alias("hour_level"))
    by_date = national.groupBy("date").agg(_relative_volume().alias("traffic_level"))
    medians = (
        with_date.filter(~_is_national_scope())
        .groupBy("date", "code")
        .agg(
            _relative_volume().alias("level"),
            ceil(F.sum("usual_orders")).alias("weight"),
        )
        .groupBy("date")
        .agg(percentile("level", 0.5, col("weight")).alias("median_level"))
    )
    return (
        with_date.join(by_hour, "hour_no").join(by_date, "date").join(medians, "date")
    )


def score_hours(orders: DataFrame, baselines: Baselines) -> DataFrame:
    """Return ``observed``, ``expected`` and ``score`` per scope, code, hour and metric.

    Hours without orders are still scored for volume.
    """
    scores = array(_volume_score(), _rate_score(), _money_score(), _duration_score())
    return (
        _with_traffic_levels(_join_baselines(orders, baselines))
        .select("code.*", "hour_no", "total", "traffic_level", inline(scores))
        .filter(isnotnull("score") & ~isnan("score"))
    )


def detect_anomalous_intervals(orders: DataFrame, baselines: Baselines) -> DataFrame:
    """Find intervals of consecutive hours where a metric of a ``scope`` stays too high or too low.

    ``observed`` and ``expected`` are means of the hourly values: order count, success rate, amount
    per successful order, or geometric mean duration in milliseconds.
    """
    keys = ["scope", "province_code", "metric", "direction"]
    score = col("score")
    return (
        score_hours(orders, baselines)
        .filter(F.abs(score) >= HOUR_THRESHOLD)
        .withColumn("direction", when(score > 0, "high").otherwise("low"))
        .withColumn("run", consecutive_hours_id(*keys))
        .groupBy(*keys, "run")
        .agg(
            period_to_timestamp(F.min("hour_no"), HOUR).alias("stretch_start"),
            period_to_timestamp(F.max("hour_no") + 1, HOUR).alias("stretch_end"),
            count("*").cast("int").alias("hours"),
            F.sum("total").alias("orders"),
            avg("observed").alias("observed"),
            avg("expected").alias("expected"),
            (F.abs(F.sum(score)) / sqrt(count("*"))).alias("score"),
            F.max("traffic_level").alias("traffic_level"),
        )
        .filter(score >= INTERVAL_THRESHOLD)
        .drop("run")
    )
