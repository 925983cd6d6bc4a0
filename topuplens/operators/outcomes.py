"""Order breakdowns and outcomes: amounts, result codes, retries and current status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    substring,
    unix_millis,
    when,
    xxhash64,
)

from topuplens.functions.numbers import as_money, safe_divide
from topuplens.functions.times import HOUR
from topuplens.operators.notices import filter_successful, filter_valid_start_time
from topuplens.operators.scaling import with_group_totals


def summarize_failure_codes(orders: DataFrame) -> DataFrame:
    """Count failures per day, province code and result code, with shares of failures and orders."""
    keys = ["day", "province_code"]
    window = Window.partitionBy(*keys)
    return (
        orders.groupBy(*keys, col("bussiness_rst").alias("result_code"))
        .agg(count("*").alias("total"), count_if(col("success") == 0).alias("failures"))
        .withColumn(
            "share_of_failures", safe_divide("failures", F.sum("failures").over(window))
        )
        .withColumn(
            "share_of_orders", safe_divide("failures", F.sum("total").over(window))
        )
        .filter(col("failures") > 0)
        .drop("total")
    )


def amount_distribution(orders: DataFrame) -> DataFrame:
    """Return each amount's share of successful orders and revenue per month and province code."""
    month = substring("request_id", 1, 6).alias("month")
    amounts = (
        filter_successful(orders)
        .groupBy(month, "province_code", col("money").alias("amount"))
        .agg(count("*").alias("success"))
        .withColumn("money", as_money(col("amount") * col("success")))
    )
    totals = [F.sum("success").alias("all_success"), F.sum("money").alias("all_money")]
    return with_group_totals(amounts, ["month", "province_code"], *totals).select(
        *amounts.columns,
        safe_divide("success", "all_success").alias("order_share"),
        safe_divide("money", "all_money").alias("money_share"),
    )


def failure_recovery(orders: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Count recovered failures per day and province code.

    A failure is recovered if the same payer succeeds in the next ``within_seconds``.

    This is a forward as-of join that generates no row pairs. Each payer's orders are split into
    time buckets of ``within_seconds``, and each success is replicated to the preceding bucket.
    Orders are pre-aggregated per millisecond, which bounds bucket size even for a hot payer.
    """
    limit_ms = within_seconds * 1000
    failed = col("success") == 0
    start_ms = col("start_ms")
    orders_per_ms = (
        filter_valid_start_time(orders)
        .filter(isnotnull("payer"))
        .groupBy(
            "payer",
            "success",
            unix_millis("started_at").alias("start_ms"),
            when(failed, col("day")).alias("day"),
            when(failed, col("province_code")).alias("province_code"),
        )
        .agg(count("*").alias("orders"))
    )
    bucket = floor(start_ms / limit_ms)
    # Sort latest first, with failures first on ties, so a success in the same millisecond falls
    # outside the failure's window frame.
    lookahead_window = (
        Window.partitionBy("payer", "slot")
        .orderBy(start_ms.desc(), "success")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    failures = (
        orders_per_ms.withColumn(
            "slot", explode(sequence(bucket - col("success"), bucket))
        )
        .withColumn(
            "wait_ms", F.min(when(~failed, start_ms)).over(lookahead_window) - start_ms
        )
        .filter(failed)
    )
    recovered = when(col("wait_ms") <= limit_ms, col("orders")).otherwise(0)
    return failures.groupBy("day", "province_code").agg(
        F.sum("orders").alias("failures"),
        F.sum(recovered).alias("recovered"),
        safe_divide(F.sum(recovered), F.sum("orders")).alias("recovery_rate"),
        safe_divide(F.sum(recovered * col("wait_ms")), F.sum(recovered)).alias(
            "avg_wait_ms"
        ),
    )


def status_updates(orders: DataFrame) -> DataFrame:
    """Convert each order to a single-notice status row for its request."""
    return orders.select(
        "request_id",
        "success",
        "money",
        "times_ms",
        "province_code",
        lit(1).alias("notices"),
        col("arrived_at").alias("first_seen"),
        col("arrived_at").alias("last_seen"),
    )


def current_status(statuses: DataFrame) -> DataFrame:
    """Merge statuses into one row per request. The merge is commutative and associative.

    The latest arrival is kept. Ties go to a success, then to the highest amount, duration and
    province code.
    """
    precedence = struct("last_seen", "success", "money", "times_ms", "province_code")
    # Spark uses a sort aggregate here. Request ids share a prefix, so a leading hash sorts faster.
    return (
        statuses.groupBy(xxhash64("request_id"), "request_id")
        .agg(
            F.max(precedence).alias("latest"),
            F.sum("notices").alias("notices"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("request_id", "notices", "first_seen", "latest.*")
        .select(*statuses.columns)
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one order per request, with its ``day`` and its :func:`current_status` measures."""
    statuses = current_status(status_updates(orders))
    return statuses.withColumns({"day": substring("request_id", 1, 8), "total": lit(1)})
