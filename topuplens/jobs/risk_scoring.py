"""Persist a failure risk model in a store and use it to score new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topuplens.models.failure_risk import (
    MODEL_SCHEMA,
    score_failure_risk,
    train_failure_risk,
)
from topuplens.operators.notices import POSITION_COLUMNS
from topuplens.sinks.store import Store, Table

RISK_MODEL = Table("failure_risk_model", MODEL_SCHEMA)


def train(store: Store, orders: DataFrame) -> None:
    """Fit a model to ``orders`` and overwrite the stored model."""
    with store.transaction() as transaction:
        transaction.replace(RISK_MODEL, train_failure_risk(orders))


def score(store: Store, log_orders: DataFrame) -> DataFrame:
    """Return each order's log position, failure label and predicted failure probability."""
    snapshot = store.snapshot()
    if RISK_MODEL.name not in snapshot.tables:
        raise ValueError(f"{store.root.path} has no risk model; train one first")
    scored = score_failure_risk(log_orders, snapshot.read(RISK_MODEL))
    return scored.select(
        *POSITION_COLUMNS, (1 - col("success")).alias("failed"), "failure_probability"
    )
