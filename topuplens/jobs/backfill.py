"""Rebuild KPI history from archived notices, at the base grain that all other KPIs roll up from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from topuplens.functions.numbers import MONEY_SUM
from topuplens.operators.kpi import CUBE_KEYS, aggregate_measures, with_province_name
from topuplens.operators.notices import (
    accepted,
    classify_archive,
    is_rejected,
    filter_rejected,
)
from topuplens.sinks.store import UNDATED, Store, Table, partition_by_day_prefix
from topuplens.sources.tables import RECHARGE_NOTICES
from topuplens.workspace import materialize

KPI_HISTORY = Table(
    "kpi_history",
    "day string, hour string, minute string, province_code string, province_name string, "
    f"total bigint, success bigint, money {MONEY_SUM}, times_ms bigint",
    date=partition_by_day_prefix("day"),
)
ARCHIVE_QUARANTINE = Table(
    "archive_quarantine",
    f"{RECHARGE_NOTICES.schema}, day string, reason string, copies bigint",
    date=partition_by_day_prefix("day"),
)


def backfill(store: Store, notices: DataFrame, provinces: DataFrame) -> None:
    """Overwrite the aggregates and rejected records for only the days present in ``notices``.

    The archive is read once. Orders are grouped by the cube keys, and rejected records by full row.
    """
    classified_df = classify_archive(notices)
    rejected_record = when(is_rejected(), struct(*notices.columns)).alias("reject")
    aggregated_df = materialize(
        aggregate_measures(classified_df, "category", *CUBE_KEYS, rejected_record)
    )
    copy_count = col("total").alias("copies")
    outputs = {
        KPI_HISTORY: with_province_name(accepted(aggregated_df), provinces),
        ARCHIVE_QUARANTINE: filter_rejected(aggregated_df).select(
            "reject.*", "day", "reason", copy_count
        ),
    }
    days_df = aggregated_df.select("day").distinct()
    partition_dates = KPI_HISTORY.dates_of(days_df)
    with store.transaction() as transaction:
        for table, df in outputs.items():
            # Invalid days share the UNDATED partition, so retain those not being backfilled.
            undated_df = transaction.read(table, partition_dates & {UNDATED})
            retained_df = undated_df.join(
                days_df, undated_df["day"].eqNullSafe(days_df["day"]), "left_anti"
            )
            transaction.replace(
                table,
                df.select(*retained_df.columns).unionByName(retained_df),
                partition_dates,
            )
