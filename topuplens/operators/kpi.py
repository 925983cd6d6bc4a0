"""Aggregations, rates and rankings of recharge orders.

All four measures are additive, so every function here accepts raw or pre-aggregated orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    row_number,
    when,
)

from topuplens.functions.numbers import sum_money, safe_divide

UNKNOWN_PROVINCE = "UNKNOWN"
DEFAULT_TOP_N = 10

MEASURES = ("total", "success", "money", "times_ms")
CUBE_KEYS = ("day", "hour", "minute", "province_code")
GRAINS = {
    "day": ("day",),
    "hour": ("day", "hour"),
    "minute": ("day", "hour", "minute"),
    "province": ("day", "province_code"),
}


def measure_sums(df: DataFrame) -> list[Column]:
    """Return a sum expression for each measure in ``df``, aliased to the measure's name."""
    return [
        (sum_money(measure) if measure == "money" else F.sum(measure)).alias(measure)
        for measure in MEASURES
        if measure in df.columns
    ]


def weight_measures(orders: DataFrame, weight_col: str) -> DataFrame:
    """Multiply each measure by ``weight_col``."""
    return orders.withColumns(
        {measure: col(measure) * col(weight_col) for measure in MEASURES}
    )


def aggregate_measures(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures by ``keys``. Map-side partial aggregation prevents skew from hot keys."""
    return orders.groupBy(*keys).agg(*measure_sums(orders))


def success_rate() -> Column:
    return safe_divide("success", "total").alias("success_rate")


def avg_ms() -> Column:
    """Return the mean duration of successful orders, or null if there are none."""
    return safe_divide("times_ms", "success").alias("avg_ms")


def with_province_name(aggregated: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_name``, defaulting to UNKNOWN for a null or unmatched code.

    Call this after aggregating. Spark broadcasts the lookup table if it is below the
    auto-broadcast threshold.
    """
    name = coalesce("province_name", lit(UNKNOWN_PROVINCE))
    return aggregated.join(provinces, "province_code", "left").withColumn(
        "province_name", name
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], places: int | None
) -> DataFrame:
    """Add each row's rank in its group as ``place``, and keep the top ``places`` (all if None).

    With a limit, each task shuffles only its local top rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("place", rank)
    return ranked if places is None else ranked.filter(col("place") <= places)


def summarize_kpis(orders: DataFrame, *keys: str) -> DataFrame:
    """Sum all measures by ``keys``, and add the success rate and mean duration of successes."""
    return aggregate_measures(orders, *keys).select("*", success_rate(), avg_ms())


def success_by_hour(orders: DataFrame) -> DataFrame:
    """Return the order count, success count and success rate per day and hour."""
    keys = GRAINS["hour"]
    return aggregate_measures(orders, *keys).select(
        *keys, "total", "success", success_rate()
    )


def revenue_by_minute(orders: DataFrame) -> DataFrame:
    """Return the success count and revenue for every minute that has an order."""
    keys = GRAINS["minute"]
    return aggregate_measures(orders, *keys).select(*keys, "success", "money")


def success_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the order count, success count and success rate per day and province code."""
    keys = GRAINS["province"]
    return with_province_name(aggregate_measures(orders, *keys), provinces).select(
        *keys, "province_name", "total", "success", success_rate()
    )


def build_kpi_cube(orders: DataFrame) -> DataFrame:
    """Sum the measures per minute and province. Output size grows with time span, not traffic."""
    return aggregate_measures(orders, *CUBE_KEYS)


def aggregate_all_grains(orders: DataFrame) -> DataFrame:
    """Aggregate by day, hour, minute and province in one pass.

    Keys that are not part of a row's ``grain`` are null.
    """
    grain = (
        when(grouping("province_code") == 0, "province")
        .when(grouping("minute") == 0, "minute")
        .when(grouping("hour") == 0, "hour")
        .otherwise("day")
    )
    return (
        build_kpi_cube(orders)
        .groupingSets([list(keys) for keys in GRAINS.values()], *CUBE_KEYS)
        .agg(grain.alias("grain"), *measure_sums(orders))
        .select("grain", *CUBE_KEYS, *MEASURES)
    )


def top_by_success(
    orders: DataFrame, provinces: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each day's top province codes by success count."""
    return _rank_province_codes(orders, provinces, ["success"], places)


def top_by_rate(
    orders: DataFrame, provinces: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each day's top province codes by success rate, then by order count."""
    return _rank_province_codes(orders, provinces, ["success_rate", "total"], places)


def _rank_province_codes(
    orders: DataFrame, provinces: DataFrame, metrics: Sequence[str], places: int
) -> DataFrame:
    order_by = [
        desc_nulls_last(name) for name in (*metrics, "province_name", "province_code")
    ]
    return rank_within_groups(
        success_by_province(orders, provinces), ["day"], order_by, places
    ).select(
        "day",
        "place",
        "province_code",
        "province_name",
        "total",
        "success",
        "success_rate",
    )


def success_by_province_name(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count successes per day and province name, combining codes that share a name."""
    by_code = with_province_name(
        aggregate_measures(orders, "day", "province_code"), provinces
    )
    return by_code.groupBy("day", "province_name").agg(
        F.sum("success").alias("success")
    )


def rank_province_names(
    scores: DataFrame,
    keys: Sequence[str] = ("day",),
    places: int | None = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank provinces in reverse sorted-set order: by success count, then name, both descending."""
    return rank_within_groups(
        scores, keys, [desc("success"), desc("province_name")], places
    )
