"""Parse and validate recharge orders from raw messages and archived notices.

Each record is assigned one ``category``: order, other service, or the first matching reason in
``REJECT_REASONS``. Invalid records never fail the job.

Orders retain their source columns and add the following:

- ``day``, ``hour``, ``minute``: characters 1-8, 9-10 and 11-12 of the request ID, as strings.
- ``started_at``: timestamp parsed from the first 17 characters of the request ID. Can be null
  only for failed orders.
- ``total`` (always 1), ``success``, ``money``, ``times_ms``: additive KPI measures. The last
  three are 0 for failed orders, whose amounts and timestamps are not validated.
- ``payer``, ``arrived_at``: the message key and arrival timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    lit,
    timestamp_millis,
    when,
    zeroifnull,
)

from topuplens.functions.columns import built_once, pushdown_barrier, first_bytes
from topuplens.functions.messages import parse_json_fields, is_complete_object
from topuplens.functions.numbers import amount
from topuplens.functions.times import (
    TIMESTAMP_LENGTH,
    digits_to_epoch_millis,
    parse_timestamp_digits,
)
from topuplens.operators.kpi import weight_measures

# Wire format: the recharge service name, the success code, and the mapping from columns to
# JSON fields. The misspelling "bussinessRst" comes from the upstream producer.
RECHARGE_SERVICE = "reChargeNotifyReq"
SUCCESS_CODE = "0000"
JSON_FIELDS = {
    "service_name": "serviceName",
    "bussiness_rst": "bussinessRst",
    "request_id": "requestId",
    "province_code": "provinceCode",
    "chargefee": "chargefee",
    "receive_notify_time": "receiveNotifyTime",
}

ORDER = "order"
OTHER_SERVICE = "other_service"
REJECT_REASONS = (
    "malformed_json",
    "service_name_missing",
    "request_id_too_short",
    "money_invalid",
    "time_invalid",
)

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")


def parse_messages(records: DataFrame, *extra_members: str) -> DataFrame:
    """Parse ``msg_value``, adding an ``is_object`` flag and the ``JSON_FIELDS`` columns.

    Each field in ``extra_members`` is also added as a column of the same name. Parsed fields
    are null unless the message is a complete JSON object.
    """
    parsed_json, field_columns = _message_columns(*extra_members)
    return records.select("*", parsed_json).select("*", *field_columns).drop("_members")


@built_once
def _message_columns(*extra_members: str) -> tuple[Column, list[Column]]:
    payload = col("msg_value")
    parsed_fields = col("_members")
    field_mapping = JSON_FIELDS | {field: field for field in extra_members}
    fields = {name: parsed_fields[field] for name, field in field_mapping.items()}
    is_object = is_complete_object(parsed_fields)
    field_columns = [
        when(is_object, value).alias(name) for name, value in fields.items()
    ]
    parsed_json = pushdown_barrier(
        parse_json_fields(payload, field_mapping.values()).alias("_members")
    )
    return parsed_json, [is_object.alias("is_object"), *field_columns]


def classify_records(
    records: DataFrame, *extra_members: str, service: str = RECHARGE_SERVICE
) -> DataFrame:
    """Add the parsed message fields, category and order columns to log records."""
    classified_df = classify_fields(parse_messages(records, *extra_members))
    return classified_df.withColumns(_record_columns(service))


@built_once
def _record_columns(service: str) -> dict[str, Column]:
    category = (
        when(~col("is_object"), "malformed_json")
        .when(isnull("service_name"), "service_name_missing")
        .when(col("service_name") != service, OTHER_SERVICE)
        .otherwise(col("category"))
    )
    return {
        "category": category,
        "payer": col("msg_key"),
        "arrived_at": col("broker_time"),
    }


def classify_archive(notices: DataFrame) -> DataFrame:
    """Add the category and order columns to archived recharge notices."""
    return classify_fields(notices).withColumn("arrived_at", col("logged_at"))


def classify_fields(notices: DataFrame) -> DataFrame:
    """Add the category, calendar keys and measures to parsed recharge notices."""
    notices = notices.select("*", *_numeric_timestamps())
    # Use one select per column: combining them generates a method too large to JIT-compile.
    for column in _validated_values():
        notices = notices.select("*", column)
    notices = notices.select("*", *_order_columns())
    return notices.drop("_start", "_notify", "_start_ms", "_notify_ms", "_amount")


def _has_success_code() -> Column:
    return col("bussiness_rst").eqNullSafe(SUCCESS_CODE)


@built_once
def _numeric_timestamps() -> list[Column]:
    return [
        parse_timestamp_digits(first_bytes("request_id", TIMESTAMP_LENGTH)).alias(
            "_start"
        ),
        when(
            _has_success_code(), parse_timestamp_digits(col("receive_notify_time"))
        ).alias("_notify"),
    ]


@built_once
def _validated_values() -> list[Column]:
    columns = (
        digits_to_epoch_millis(col("_start")).alias("_start_ms"),
        digits_to_epoch_millis(col("_notify")).alias("_notify_ms"),
        when(_has_success_code(), amount(col("chargefee"))).alias("_amount"),
    )
    return [pushdown_barrier(column) for column in columns]


@built_once
def _order_columns() -> list[Column]:
    is_success = _has_success_code()
    request_id = col("request_id")
    duration_ms = col("_notify_ms") - col("_start_ms")
    min_length = when(is_success, TIMESTAMP_LENGTH).otherwise(len("yyyyMMddHHmm"))
    is_too_short = zeroifnull(length(request_id)) < min_length
    category = (
        when(isnull("_start") & is_too_short, "request_id_too_short")
        .when(~is_success, ORDER)
        .when(isnull("_amount"), "money_invalid")
        .when(duration_ms.isNull(), "time_invalid")
        .otherwise(ORDER)
    )
    return [
        category.alias("category"),
        request_id.substr(1, 8).alias("day"),
        request_id.substr(9, 2).alias("hour"),
        request_id.substr(11, 2).alias("minute"),
        timestamp_millis("_start_ms").alias("started_at"),
        lit(1).alias("total"),
        is_success.cast("int").alias("success"),
        zeroifnull("_amount").alias("money"),
        zeroifnull(duration_ms).alias("times_ms"),
    ]


def may_match_service(service: str = RECHARGE_SERVICE) -> Column:
    """Return a prefilter that excludes only messages that cannot match the service.

    Excluded messages need not be parsed. Messages containing a backslash always pass, because
    the service name may be JSON-escaped.
    """
    payload = col("msg_value")
    return payload.contains(service) | payload.contains("\\")


def is_order() -> Column:
    return col("category") == ORDER


def is_rejected() -> Column:
    return col("category").isin(*REJECT_REASONS)


def accepted(classified_df: DataFrame) -> DataFrame:
    """Return the records classified as orders."""
    return classified_df.filter(is_order())


def filter_rejected(classified_df: DataFrame) -> DataFrame:
    """Return rejected records, with ``category`` renamed to ``reason``."""
    return classified_df.filter(is_rejected()).withColumnRenamed("category", "reason")


def extract_log_orders(
    records: DataFrame, *extra_members: str, service: str = RECHARGE_SERVICE
) -> DataFrame:
    """Extract orders from batch or streaming log records, without deduplicating notices."""
    candidates_df = records.filter(may_match_service(service))
    return accepted(classify_records(candidates_df, *extra_members, service=service))


def extract_landed_orders(landed_df: DataFrame) -> DataFrame:
    """Extract orders from landed raw messages, weighting their measures by ``n``.

    ``payer`` and ``arrived_at`` are null because this source does not provide them.
    """
    null_columns = {
        "msg_key": lit(None).cast("string"),
        "broker_time": lit(None).cast("timestamp"),
    }
    return weight_measures(extract_log_orders(landed_df.withColumns(null_columns)), "n")


def extract_archive_orders(notices: DataFrame) -> DataFrame:
    """Extract orders from archived recharge notices, without deduplicating them."""
    return accepted(classify_archive(notices))


def filter_valid_start_time(orders: DataFrame) -> DataFrame:
    """Return orders with a valid start timestamp."""
    return orders.filter(isnotnull("started_at"))


def filter_successful(orders: DataFrame) -> DataFrame:
    """Return successful orders. For the archive, this filter is pushed down to the Parquet scan."""
    return orders.filter(col("bussiness_rst") == SUCCESS_CODE)
