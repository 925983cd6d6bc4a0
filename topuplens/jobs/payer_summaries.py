"""Maintain daily payer sketches for estimating distinct payers over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topuplens.operators.sketches import daily_payer_sketches
from topuplens.sinks.store import Store, Table

PAYER_SKETCHES = Table(
    "payer_sketches", "order_date date, success bigint, payers binary"
)


def summarise_payers(store: Store, orders: DataFrame) -> None:
    """Upsert the sketch for each day with a paid order in ``orders``. Other days are unchanged."""
    with store.transaction() as transaction:
        existing = transaction.portion(PAYER_SKETCHES)
        new_sketches = transaction.add(
            PAYER_SKETCHES, daily_payer_sketches(orders)
        ).read()
        if existing.folders:
            unchanged_sketches = existing.read().join(
                new_sketches, "order_date", "left_anti"
            )
            transaction.replace(
                PAYER_SKETCHES, unchanged_sketches.unionByName(new_sketches)
            )
