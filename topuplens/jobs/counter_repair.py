"""Repair counters corrupted by replays, skipped records or crashes in an earlier deployment."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from topuplens.functions.numbers import MONEY_SUM, as_money
from topuplens.operators.counters import (
    COUNTER_KEY,
    counter_increments,
    key_day,
    sum_counters,
)
from topuplens.operators.kpi import build_kpi_cube
from topuplens.sinks.store import Store, Table
from topuplens.streaming.kpi_job import COUNTERS, KPI_PREFIX
from topuplens.workspace import materialize

# Audit log of every counter a repair checked, with its previous value and the delta applied.
CORRECTIONS = Table(
    "counter_corrections",
    f"commit_no bigint, store_key string, field_name string, stored {MONEY_SUM}, "
    f"correction {MONEY_SUM}, state string",
    date=key_day,
)


def repair_counters(
    store: Store,
    orders: DataFrame,
    provinces: DataFrame,
    days: Collection[str] | None = None,
    prefix: str = KPI_PREFIX,
) -> DataFrame:
    """Recompute the counters for ``days`` (default: every day with an order) from ``orders``.

    ``orders`` must be complete for these days: a stored counter with no matching order is reset
    to 0. Other days and prefixes are unchanged. All corrections are written in one commit, so
    rerunning the repair changes no counter.

    Returns this repair's ``CORRECTIONS`` rows, each with the ``amount`` now stored. ``state``
    describes the counter before the repair: ``missing``, ``too_high``, ``too_low`` or ``equal``.
    """
    if days is not None:
        orders = orders.filter(col("day").isin(*days))
    recomputed = materialize(
        sum_counters(counter_increments(build_kpi_cube(orders), provinces, prefix))
    )
    dates = COUNTERS.dates_of(recomputed)
    affected_days = recomputed.select(key_day().alias("day")).distinct()
    correction = col("correction")
    state = (
        when(isnull("stored"), "missing")
        .when(correction < 0, "too_high")
        .when(correction > 0, "too_low")
        .otherwise("equal")
    )
    with store.transaction() as transaction:
        comparison = (
            transaction.read(COUNTERS, dates)
            .filter(col("store_key").startswith(f"{prefix}:"))
            .join(affected_days, key_day() == col("day"), "left_semi")
            .withColumnRenamed("amount", "stored")
            .join(recomputed, COUNTER_KEY, "full")
            .withColumn("correction", as_money(as_money("amount") - as_money("stored")))
            .withColumns({"state": state, "commit_no": lit(transaction.version)})
        )
        corrections = transaction.add(CORRECTIONS, comparison).read()
        deltas = corrections.filter("state != 'equal'").withColumnRenamed(
            "correction", "amount"
        )
        transaction.add(COUNTERS, deltas)
    repaired = corrections.join(store.read(COUNTERS, dates), COUNTER_KEY)
    return repaired.select(*COUNTER_KEY, "stored", "amount", "correction", "state")
