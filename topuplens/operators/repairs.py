"""Rule-based repairs for rejected records and unmatched province codes.

These are suggestions for whoever reviews quarantined records. No job applies them automatically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    ltrim,
    regexp_replace,
    rpad,
    trim,
    when,
)

from topuplens.operators.kpi import aggregate_measures
from topuplens.operators.notices import (
    RECHARGE_SERVICE,
    accepted,
    classify_fields,
    parse_messages,
)

_LOG_PREFIX = r'^[^{\["]+(?=\{)'
_CURRENCY_SIGN = r"^[¥￥]|元\z"
_SECOND_PRECISION_TIMESTAMP = (
    r"^(?:[0-9]{14}|[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})\z"
)


def repair_rejected_orders(
    rejects: DataFrame, service: str = RECHARGE_SERVICE
) -> DataFrame:
    """Apply three repairs to quarantined records, and return those that become valid orders.

    Strip any text before the JSON object, remove the currency sign from the amount, and pad a
    second-precision notify time, with or without separators, with 0 milliseconds.
    """
    notify_time = col("receive_notify_time")
    padded = rpad(regexp_replace(notify_time, "[^0-9]", ""), 17, "0")
    repairs = {
        "chargefee": regexp_replace("chargefee", _CURRENCY_SIGN, ""),
        "receive_notify_time": when(
            notify_time.rlike(_SECOND_PRECISION_TIMESTAMP), padded
        ).otherwise(notify_time),
    }
    stripped = rejects.withColumn(
        "msg_value", regexp_replace("msg_value", _LOG_PREFIX, "")
    )
    notices = parse_messages(stripped).filter(col("service_name") == service)
    return accepted(classify_fields(notices.withColumns(repairs)))


def suggest_code_corrections(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Suggest corrections for unmatched codes that match exactly one known code once normalized.

    Normalization strips surrounding spaces and leading zeros.
    """
    normalized_code = ltrim(trim("province_code"), lit("0"))
    unambiguous_codes = (
        provinces.groupBy(normalized_code.alias("bare_code"))
        .agg(
            count("*").alias("codes"),
            F.min("province_code").alias("listed_code"),
            F.min("province_name").alias("province_name"),
        )
        .filter(col("codes") == 1)
    )
    return (
        aggregate_measures(orders, "province_code")
        .withColumn("bare_code", normalized_code)
        .join(unambiguous_codes, "bare_code")
        .filter(col("province_code") != col("listed_code"))
        .select(
            "province_code", "listed_code", "province_name", "total", "success", "money"
        )
    )
