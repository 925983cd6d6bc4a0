"""Multiplicative effects of province, hour of day and day on the failure rate.

The factors are estimated by iterative proportional fitting on counts per province, hour and day.
Each iteration runs one aggregation: executors refit the province rates and return a sum per
(hour, day) pair, which the driver uses to update the hour and day factors.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    stack,
    struct,
    zeroifnull,
)

from topuplens.functions.numbers import safe_divide
from topuplens.operators.notices import filter_valid_start_time
from topuplens.workspace import materialize

ITERATIONS = 20


def fit_failure_factors(orders: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return the order count, failure count and fitted ``factor`` per dimension and level.

    An order's expected failure rate is the overall rate times its three factors. Each iteration
    updates one dimension at a time so that expected failures match observed failures per level.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    provinces, num_days = _collect_cells_by_province(orders)
    cells = provinces.select(inline("cells"))
    total, failures = _sum_by_hour_and_day(
        cells, num_days, col("total"), col("failures")
    )

    hour_factors = np.ones(24)
    day_factors = np.ones(num_days)
    province_rate = _province_rate()
    for _ in range(iterations):
        refitted = _with_factors(provinces, hour_factors, day_factors).select(
            "*", province_rate
        )
        cells = refitted.select("province", "province_rate", inline("cells"))
        (expected,) = _sum_by_hour_and_day(
            cells, num_days, col("total") * col("province_rate")
        )
        hour_factors = _observed_expected_ratio(
            failures.sum(axis=1), expected @ day_factors
        )
        day_factors = _observed_expected_ratio(
            failures.sum(axis=0), hour_factors @ expected
        )

    overall_rate = float(failures.sum() / max(total.sum(), 1))
    return _aggregate_by_level(
        _with_factors(cells, hour_factors, day_factors), overall_rate
    )


def _collect_cells_by_province(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per province with its ``cells`` (at most 24 per day), and the day count."""
    cells = materialize(
        filter_valid_start_time(orders)
        .groupBy(col("province_code").alias("province"), "hour", "day")
        .agg(count("*").alias("total"), count_if(col("success") == 0).alias("failures"))
        .withColumn("hour_no", col("hour").cast("int"))
    )
    days = cells.select("day").distinct().toArrow()
    indexed_days = days.append_column("day_no", pa.array(range(len(days)), pa.int32()))
    cell = struct("hour", "day", "hour_no", "day_no", "total", "failures")
    provinces = (
        cells.join(orders.sparkSession.createDataFrame(indexed_days), "day")
        .groupBy("province")
        .agg(
            F.sum("failures").alias("province_failures"),
            collect_list(cell).alias("cells"),
        )
    )
    return materialize(provinces), len(days)


def _sum_by_hour_and_day(
    cells: DataFrame, num_days: int, *values: Column
) -> np.ndarray:
    """Sum each value across provinces into an hour-by-day matrix."""
    sums = np.zeros((len(values), 24, num_days))
    for hour, day, *row in (
        cells.groupBy("hour_no", "day_no").agg(*map(F.sum, values)).collect()
    ):
        sums[:, hour, day] = row
    return sums


def _with_factors(
    df: DataFrame, hour_factors: np.ndarray, day_factors: np.ndarray
) -> DataFrame:
    def to_literal(factors: np.ndarray) -> Column:
        # Serialize as JSON to send the array to the JVM in one call instead of one per element.
        return from_json(lit(json.dumps(factors.tolist())), "array<double>")

    return df.withColumns(
        {"by_hour": to_literal(hour_factors), "by_day": to_literal(day_factors)}
    )


def _province_rate() -> Column:
    """Return the rate that fits a province's observed failures, given the hour and day factors."""

    def add_exposure(acc: Column, cell: Column) -> Column:
        factor = col("by_hour")[cell["hour_no"]] * col("by_day")[cell["day_no"]]
        return acc + cell["total"] * factor

    exposure = aggregate("cells", lit(0.0), add_exposure)
    return zeroifnull(safe_divide("province_failures", exposure)).alias("province_rate")


def _observed_expected_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.divide(
        observed, expected, out=np.zeros_like(expected), where=observed > 0
    )


def _aggregate_by_level(cells: DataFrame, overall_rate: float) -> DataFrame:
    factors = {
        "province": zeroifnull(safe_divide("province_rate", lit(overall_rate))),
        "hour": col("by_hour")[col("hour_no")],
        "day": col("by_day")[col("day_no")],
    }
    stack_args = [
        arg for name, factor in factors.items() for arg in (lit(name), name, factor)
    ]
    levels = stack(lit(len(factors)), *stack_args).alias("dimension", "level", "factor")
    return (
        cells.select(levels, "total", "failures")
        .groupBy("dimension", "level")
        .agg(
            F.sum("total").alias("total"),
            F.sum("failures").alias("failures"),
            F.max("factor").alias("factor"),
        )
    )
