"""Predict recharge failure probability from province, hour of day and payer.

The model is additive in log odds and stored as a table of ``feature``, ``level`` and ``weight``.
It is fitted in stages: smoothed failure rates per province code, then one damped Newton step for
hours, then one for payers. Unseen levels get a weight of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    ln,
    zeroifnull,
)

from topuplens.operators.kpi import aggregate_measures
from topuplens.operators.notices import filter_valid_start_time
from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize

MODEL_SCHEMA = "feature string, level string, weight double"

FEATURES = ("province_code", "hour", "payer")
# Smooth each province's failure rate with this many pseudo-observations at the overall rate.
PRIOR_ORDERS = 20
# Ridge penalty on hour and payer weights. Keeps the weights of rare payers near 0.
L2_PENALTY = 10
# Keeps a probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


def _encode_level(feature: str) -> Column:
    """Encode a feature as a null-safe join key, prefixing values so null is a distinct level."""
    return coalesce(concat(lit("="), feature), lit("null"))


def _sigmoid(log_odds: Column) -> Column:
    clipped = greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds))
    return 1 / (1 + exp(-clipped))


def train_failure_risk(orders: DataFrame) -> DataFrame:
    """Fit the model weights in two passes over the orders with a valid start time."""
    levels = [_encode_level(feature).alias(feature) for feature in FEATURES]
    examples = filter_valid_start_time(orders).select(*levels, "total", "success")
    cell_keys = ["province_code", "hour"]
    cells = materialize(aggregate_measures(examples, *cell_keys))
    total, success = (value or 0 for value in aggregate_measures(cells).first())
    overall_rate = (total - success + 1) / (total + 2)
    intercept = math.log(overall_rate / (1 - overall_rate))

    smoothed_failures = col("total") - col("success") + PRIOR_ORDERS * overall_rate
    smoothed_successes = col("success") + PRIOR_ORDERS * (1 - overall_rate)
    province_weights = aggregate_measures(cells, "province_code").select(
        "province_code",
        (ln(smoothed_failures / smoothed_successes) - intercept).alias("weight"),
    )
    cells = _add_weights(
        cells.withColumn("log_odds", lit(intercept)), province_weights, "province_code"
    )
    hour_weights = _newton_step(cells, "hour")
    cell_log_odds = materialize(
        _add_weights(cells, hour_weights, "hour").select(*cell_keys, "log_odds")
    )
    payer_weights = _newton_step(
        skew_safe_join(examples, cell_log_odds, cell_keys, salt_by=["payer"]), "payer"
    )

    model = orders.sparkSession.range(1).select(
        lit("intercept"), lit(""), lit(intercept)
    )
    for feature, weights in zip(
        FEATURES, (province_weights, hour_weights, payer_weights)
    ):
        model = model.union(weights.select(lit(feature), feature, "weight"))
    return model.toDF("feature", "level", "weight")


def _add_weights(cells: DataFrame, weights: DataFrame, feature: str) -> DataFrame:
    updated_log_odds = col("log_odds") + col("weight")
    return (
        cells.join(weights, feature)
        .withColumn("log_odds", updated_log_odds)
        .drop("weight")
    )


def _newton_step(counts: DataFrame, feature: str) -> DataFrame:
    """Compute each level's ``weight`` as one L2-regularized Newton step from ``log_odds``."""
    total, risk = col("total"), col("risk")
    gradient = F.sum(total - col("success") - total * risk)
    hessian = F.sum(total * risk * (1 - risk))
    return (
        counts.withColumn("risk", _sigmoid(col("log_odds")))
        .groupBy(feature)
        .agg((gradient / (hessian + L2_PENALTY)).alias("weight"))
    )


def score_failure_risk(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return orders with a valid start time, adding ``failure_probability`` from a stored model."""
    intercept = model.filter(col("feature") == "intercept").first().weight
    scored = filter_valid_start_time(orders).withColumn("log_odds", lit(intercept))
    for feature in FEATURES:
        weights = model.filter(col("feature") == feature).select("level", "weight")
        scored = (
            skew_safe_join(
                scored.withColumn("level", _encode_level(feature)),
                weights,
                ["level"],
                ["request_id"],
            )
            .withColumn("log_odds", col("log_odds") + zeroifnull("weight"))
            .drop("weight")
        )
    probability = _sigmoid(col("log_odds")).alias("failure_probability")
    return scored.select(*orders.columns, probability)
