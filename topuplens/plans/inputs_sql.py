"""Shared DuckDB CTEs and expressions for parsing messages and extracting orders.

They favor readability over performance and share no code with the Spark operators.
"""


def utc_timestamp_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_decimal_sql(expr: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN TRY_CAST(round(TRY_CAST(trim({expr}) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END"""


def _parse_timestamp_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{17}}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y%m%d%H%M%S%g') END"""


def orders(source: str, name: str) -> str:
    """Build the CTEs ``<name>_classified`` and ``<name>`` (valid orders) from parsed messages."""
    return f"""
{name}_values AS (
    SELECT *, bussiness_rst IS NOT DISTINCT FROM '0000' AS ok,
        {parse_decimal_sql("chargefee")} AS fee,
        {_parse_timestamp_sql("request_id[1:17]")} AS started_at,
        {_parse_timestamp_sql("receive_notify_time")} AS notified_at
    FROM {source}),
{name}_classified AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'malformed_json'
        WHEN service_name IS NULL THEN 'service_name_missing'
        WHEN service_name <> 'reChargeNotifyReq' THEN 'other_service'
        WHEN request_id IS NULL OR length(request_id) < 12 OR (ok AND length(request_id) < 17)
            THEN 'request_id_too_short'
        WHEN ok AND fee IS NULL THEN 'money_invalid'
        WHEN ok AND (started_at IS NULL OR notified_at IS NULL) THEN 'time_invalid'
        ELSE 'order' END AS category
    FROM {name}_values),
{name} AS (
    SELECT *, request_id[1:8] AS day, request_id[9:10] AS hour, request_id[11:12] AS minute,
        ok::INT AS success,
        if(ok, fee, 0)::DECIMAL(18,2) AS money,
        if(ok, epoch_ms(notified_at) - epoch_ms(started_at), 0) AS times_ms
    FROM {name}_classified WHERE category = 'order')"""


def parsed_messages_cte(source: str, name: str) -> str:
    """Build the CTE ``<name>``, which adds parsed JSON message fields to the ``source`` records."""
    return f"""
{name}_objects AS (
    SELECT *, CASE WHEN json_valid(msg_value)
        THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS body
    FROM {source}),
{name} AS (
    SELECT *, body IS NOT NULL AS is_object,
        body ->> '$.serviceName' AS service_name,
        body ->> '$.bussinessRst' AS bussiness_rst,
        body ->> '$.requestId' AS request_id,
        body ->> '$.provinceCode' AS province_code,
        body ->> '$.chargefee' AS chargefee,
        body ->> '$.receiveNotifyTime' AS receive_notify_time
    FROM {name}_objects)"""


# Defines the CTEs `log`, `parsed`, `live_classified` and `live` (orders from the topic log).
LOG_ORDERS_CTE = f"""
log AS (SELECT *, {utc_timestamp_sql("broker_time")} AS arrived_at, msg_key AS payer FROM topic_log),
{parsed_messages_cte("log", "parsed")},
{orders("parsed", "live")}"""

# Defines the CTE `past` (orders from the archive).
ARCHIVE_ORDERS_CTE = f"""
archive AS (
    SELECT *, {utc_timestamp_sql("logged_at")} AS arrived_at, true AS is_object,
        'reChargeNotifyReq' AS service_name
    FROM recharge_notices),
{orders("archive", "past")}"""

# Defines the CTE `every_order`, the union of both sources. `is_new` is true for topic log orders.
ALL_ORDERS_CTE = f"""{LOG_ORDERS_CTE}, {ARCHIVE_ORDERS_CTE},
every_order AS (
    SELECT *, true AS is_new FROM live UNION ALL BY NAME SELECT *, false AS is_new FROM past)"""

TOTAL = "count(*) AS total"
SUCCESS = "sum(success)::BIGINT AS success"
MONEY = "sum(money)::DECIMAL(28,2) AS money"
TIMES_MS = "sum(times_ms)::BIGINT AS times_ms"
SUCCESS_RATE = "sum(success) / count(*) AS success_rate"
AVG_MS = "avg(times_ms) FILTER (success = 1) AS avg_ms"
NAME = "coalesce(province_name, 'UNKNOWN') AS province_name"
VALUE_BYTES = "coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes"
