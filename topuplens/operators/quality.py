"""Data quality checks: rejected records, schema drift, unknown codes, duplicates and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_contains_key,
    schema_of_variant,
    unix_micros,
    when,
)

from topuplens.functions.columns import pushdown_barrier
from topuplens.functions.messages import CLOSING_MEMBER, parse_json_map, json_type_name
from topuplens.functions.numbers import as_money, sum_money, safe_divide
from topuplens.functions.times import DAY, HOUR, MINUTE, floor_to_period
from topuplens.operators.kpi import aggregate_measures
from topuplens.operators.notices import (
    JSON_FIELDS,
    OTHER_SERVICE,
    REJECT_REASONS,
    is_order,
    is_rejected,
    filter_valid_start_time,
)
from topuplens.operators.scaling import with_group_totals
from topuplens.workspace import materialize

# Exclusive upper bound of each lateness bucket, in seconds. Anything later is "older".
LATENESS_BUCKETS = {
    "early": 0,
    "under_1m": MINUTE,
    "under_10m": 10 * MINUTE,
    "under_1h": HOUR,
    "under_1d": DAY,
}


def intake_by_hour(classified: DataFrame) -> DataFrame:
    """Count the log records in each category per topic and arrival hour."""
    non_order_counts = [
        count_if(col("category") == category).alias(category)
        for category in (OTHER_SERVICE, *REJECT_REASONS)
    ]
    return classified.groupBy(
        "topic", floor_to_period("broker_time", HOUR).alias("arrival_hour")
    ).agg(
        count("*").alias("records"),
        count_if(is_order()).alias("orders"),
        *non_order_counts,
        safe_divide(count_if(is_rejected()), count("*")).alias("reject_rate"),
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile each service's top-level JSON fields: type, frequency, and first and last seen."""
    fields = col("members")
    service = fields[JSON_FIELDS["service_name"]].try_cast("string")
    keys = ["service_name", "member_name", "json_type"]
    counts = materialize(
        records.select(
            "*", pushdown_barrier(parse_json_map(col("msg_value")).alias("members"))
        )
        .filter(map_contains_key(fields, CLOSING_MEMBER))
        .select("*", pushdown_barrier(service.alias("service_name")))
        .select("*", explode(fields).alias("member_name", "member"))
        .withColumn("variant_schema", schema_of_variant("member"))
        .withColumn("json_type", json_type_name(col("variant_schema")))
        .groupBy(*keys)
        .agg(
            count("*").alias("records"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    # Every parsed object, even an empty one, has the CLOSING_MEMBER sentinel exactly once.
    is_sentinel = col("member_name") == CLOSING_MEMBER
    object_count = F.sum(when(is_sentinel, col("records"))).alias("objects")
    return (
        with_group_totals(counts, ["service_name"], object_count)
        .filter(~is_sentinel)
        .withColumn("share", safe_divide("records", "objects"))
        .select(*keys, "records", "share", "first_seen", "last_seen")
    )


def find_unmatched_codes(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the codes missing from ``provinces``, with their totals and share of all orders."""
    by_code = materialize(
        orders.groupBy("province_code").agg(
            count("*").alias("total"),
            F.sum("success").alias("success"),
            sum_money("money").alias("money"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    total_orders = by_code.agg(F.sum("total")).scalar()
    unmatched = by_code.join(provinces, "province_code", "left_anti")
    return unmatched.withColumn("share", col("total") / total_orders)


def find_duplicate_requests(orders: DataFrame) -> DataFrame:
    """Find requests with multiple orders, and the revenue beyond their largest successful order."""
    max_success_amount = F.max(when(col("success") == 1, col("money")))
    return (
        orders.groupBy("request_id")
        .agg(
            count("*").alias("notices"),
            F.sum("success").alias("successes"),
            F.sum("success").between(1, count("*") - 1).alias("conflicting"),
            as_money(F.sum("money") - max_success_amount).alias("excess_money"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .filter(col("notices") > 1)
    )


def profile_lateness(orders: DataFrame) -> DataFrame:
    """Group each day's orders into ``LATENESS_BUCKETS`` by the delay from start to arrival."""
    lateness_micros = unix_micros("arrived_at") - unix_micros("started_at")
    bucket_index = sum(
        (lateness_micros >= seconds * 1_000_000).cast("int")
        for seconds in LATENESS_BUCKETS.values()
    )
    day_window = Window.partitionBy("day")
    running_total = F.sum("total").over(day_window.orderBy("band_no"))
    return aggregate_measures(
        filter_valid_start_time(orders), "day", bucket_index.alias("band_no")
    ).select(
        "day",
        get(lit([*LATENESS_BUCKETS, "older"]), "band_no").alias("band"),
        "total",
        "money",
        safe_divide(running_total, F.sum("total").over(day_window)).alias(
            "cumulative_share"
        ),
    )


def value_counts(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct message in the value table and in the log."""
    return (
        landed.selectExpr("msg_value", "n AS landed", "0 AS logged")
        .unionByName(records.selectExpr("msg_value", "0 AS landed", "1 AS logged"))
        .groupBy("msg_value")
        .agg(F.sum("landed").alias("landed"), F.sum("logged").alias("logged"))
        .withColumn("total", col("landed") + col("logged"))
    )
