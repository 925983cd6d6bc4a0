"""Fit fast and slow duration modes per province using expectation-maximisation (EM).

Log durations are modelled as a two-component Gaussian mixture. The fit runs on the exact duration
histogram, whose size depends on the range of durations rather than on order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    struct,
    when,
)

from topuplens.operators.durations import duration_histogram
from topuplens.operators.scaling import is_small, skew_safe_join
from topuplens.workspace import materialize

ITERATIONS = 20
MIN_SAMPLES = 30
MIN_STDDEV = 0.01
_ITERATIONS_PER_CHECKPOINT = 4


def fit_duration_modes(orders: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit both modes and the slow mode's share per province code with enough positive durations.

    Components are initialized one standard deviation either side of the mean, with equal weights.
    Each iteration is one aggregation of the histogram, so a code's data need not fit in one task.
    """
    x = col("x")
    count = col("orders")
    overall_mean = col("centre")
    histogram = duration_histogram(
        orders.filter(col("times_ms") > 0), ["province_code"]
    )
    # Wrap the code in a struct to get a null-safe join key.
    join_key = struct("province_code").alias("code")
    bins = materialize(histogram.select(join_key, ln("times_ms").alias("x"), count))
    code_stats = bins.groupBy("code").agg(
        F.sum(count).alias("samples"),
        when(F.count("*") == 1, F.min(x))
        .otherwise(_weighted_mean(x, count))
        .alias("centre"),
    )
    model = materialize(code_stats.filter(col("samples") >= MIN_SAMPLES))
    # The model has one row per code in every iteration, so its size only needs checking once.
    can_broadcast = is_small(model)

    def update_model(model: DataFrame, parameters: list[Column]) -> DataFrame:
        if can_broadcast:
            joined = bins.join(broadcast(model), "code")
        else:
            joined = skew_safe_join(bins, materialize(model), ["code"], ["x"], "inner")
        return joined.groupBy("code", "samples").agg(*parameters)

    stddev = sqrt(_weighted_mean((x - overall_mean) ** 2, count))
    first_component = _component_columns(
        1, lit(0.5), F.max(overall_mean) - stddev, stddev**2
    )
    second_component = _component_columns(
        2, lit(0.5), F.max(overall_mean) + stddev, stddev**2
    )
    model = update_model(model, first_component + second_component)
    updates = _updated_component(1, other=2) + _updated_component(2, other=1)
    for iteration in range(1, iterations + 1):
        model = update_model(model, updates)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            model = materialize(model)

    second_is_slow = col("mean2") >= col("mean1")
    return model.select(
        "code.province_code",
        "samples",
        exp(least("mean1", "mean2")).alias("fast_ms"),
        exp(greatest("mean1", "mean2")).alias("slow_ms"),
        when(second_is_slow, col("weight2"))
        .otherwise(col("weight1"))
        .alias("slow_share"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(weight * value) / F.sum(weight)


def _component_columns(
    k: int, weight: Column, mean: Column, variance: Column
) -> list[Column]:
    stddev = sqrt(greatest(variance, lit(MIN_STDDEV**2)))
    return [
        weight.alias(f"weight{k}"),
        mean.alias(f"mean{k}"),
        stddev.alias(f"deviation{k}"),
    ]


def _updated_component(k: int, other: int) -> list[Column]:
    x = col("x")
    soft_count = col("orders") / (1 + exp(_log_density(other) - _log_density(k)))
    # Taking moments about the previous mean keeps the one-pass variance numerically stable.
    residual = x - col(f"mean{k}")
    variance = (
        _weighted_mean(residual**2, soft_count)
        - _weighted_mean(residual, soft_count) ** 2
    )
    return _component_columns(
        k, F.sum(soft_count) / F.sum("orders"), _weighted_mean(x, soft_count), variance
    )


def _log_density(k: int) -> Column:
    weight, mean, stddev = (
        col(f"{name}{k}") for name in ("weight", "mean", "deviation")
    )
    return ln(weight / stddev) - ((col("x") - mean) / stddev) ** 2 / 2
