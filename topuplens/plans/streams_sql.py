"""DuckDB batch queries that reproduce the final results of :mod:`topuplens.plans.streams`."""

from topuplens.plans.inputs_sql import (
    LOG_ORDERS_CTE,
    MONEY,
    NAME,
    SUCCESS_RATE,
    SUCCESS,
    TIMES_MS,
    TOTAL,
    VALUE_BYTES,
    parse_decimal_sql,
    utc_timestamp_sql,
)


def named(orders: str) -> str:
    """Build the ``named`` CTE, which adds the province name to each order."""
    return f"""named AS (
    SELECT * EXCLUDE (province_name), {NAME}
    FROM {orders} LEFT JOIN provinces USING (province_code))"""


def increments_cte(orders: str) -> str:
    """Build the ``increments`` CTE of counter increments from orders with province names."""
    return f"""increments(store_key, field_name, amount) AS (
    SELECT 'kpi:' || day, 'total', 1::DECIMAL(28,2) FROM {orders}
    UNION ALL SELECT 'kpi:' || day, 'success', success FROM {orders}
    UNION ALL SELECT 'kpi:' || day, 'money', money FROM {orders}
    UNION ALL SELECT 'kpi:' || day, 'times', times_ms FROM {orders}
    UNION ALL SELECT 'kpi:' || day, 'total-' || hour, 1 FROM {orders}
    UNION ALL SELECT 'kpi:' || day, 'success-' || hour, success FROM {orders}
    UNION ALL SELECT 'kpi:' || day || ':m', 's-' || hour || minute, success FROM {orders}
    UNION ALL SELECT 'kpi:' || day || ':m', 'm-' || hour || minute, money FROM {orders}
    UNION ALL SELECT 'kpi:' || day || ':total', province_name, 1 FROM {orders}
    UNION ALL SELECT 'kpi:' || day || ':success', province_name, success FROM {orders}
    UNION ALL SELECT 'kpi:' || day || ':success:z', province_name, success FROM {orders})"""


_NAMED = f"{LOG_ORDERS_CTE}, {named('live')}"

RECHARGE_KPI_STREAM = f"""WITH {_NAMED}, {increments_cte("named")}
SELECT store_key, field_name, sum(amount)::DECIMAL(28,2) AS amount FROM increments GROUP BY 1, 2"""

RECHARGE_KPI_RESUME = f"""WITH {_NAMED},
resume AS (
    SELECT topic, partition_id, max(msg_offset) + 1 AS log_end,
        max(TRY_CAST(field_value AS BIGINT)) AS stored
    FROM topic_log LEFT JOIN offset_hashes
        ON hash_key = topic || '-kpi-main' AND field_name = partition_id::VARCHAR
        AND regexp_full_match(field_value, '[0-9]{{1,18}}')
    GROUP BY 1, 2),
unread AS (
    SELECT * FROM named JOIN resume USING (topic, partition_id)
    WHERE stored IS NULL OR msg_offset >= stored),
{increments_cte("unread")}
SELECT store_key, field_name, sum(amount)::DECIMAL(28,2) AS amount
FROM (SELECT * FROM increments
      UNION ALL SELECT store_key, field_name, coalesce({parse_decimal_sql("field_value")}, 0)
      FROM counter_store WHERE starts_with(store_key, 'kpi:'))
GROUP BY 1, 2
UNION ALL
SELECT topic || '-kpi-main', partition_id::VARCHAR, greatest(log_end, coalesce(stored, log_end))
FROM resume"""

RECHARGE_KPI_CRASH_RESTART = f"""WITH {LOG_ORDERS_CTE},
days AS (SELECT day, {TOTAL}, {SUCCESS}, {MONEY}, {TIMES_MS} FROM live GROUP BY 1)
SELECT *, total AS hour_total, total AS province_total, success AS minute_success,
    money AS minute_money
FROM days"""

_UNREAD = """own AS (SELECT * FROM stored_offsets WHERE group_id = 'raw-loader'),
unread AS (
    SELECT * FROM topic_log LEFT JOIN own USING (topic, partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset)"""

RAW_VALUE_LANDING = f"""WITH {_UNREAD}
SELECT msg_value, n FROM landed_values UNION ALL SELECT msg_value, 1 FROM unread"""

RAW_VALUE_LANDING_RESTART = f"""WITH {_UNREAD},
landed AS (
    SELECT topic, partition_id, count(*) AS n, {VALUE_BYTES}, max(msg_offset) + 1 AS log_end
    FROM unread GROUP BY 1, 2)
SELECT topic, partition_id, own.next_offset AS start_offset, coalesce(n, 0) AS rows_landed,
    coalesce(value_bytes, 0) AS value_bytes, coalesce(log_end, own.next_offset) AS next_offset
FROM own FULL JOIN landed USING (topic, partition_id)"""

STREAM_PROVINCE_LEADERBOARD = f"""WITH {_NAMED}
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY sum(success) DESC, province_name DESC)::INT
        AS place,
    province_name, sum(success)::BIGINT AS score
FROM named GROUP BY day, province_name QUALIFY place <= 10"""

STREAM_DEDUPLICATED_KPI = f"""WITH {LOG_ORDERS_CTE}
SELECT day, hour, {TOTAL}, {SUCCESS}, {MONEY}
FROM (SELECT DISTINCT msg_value, day, hour, success, money FROM live) GROUP BY 1, 2"""

STREAM_SUCCESS_RATE_ALERTS = f"""WITH {LOG_ORDERS_CTE},
windows AS (
    SELECT province_code, success,
        time_bucket(INTERVAL 5 MINUTES, started_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM live WHERE started_at IS NOT NULL)
SELECT window_start, province_code, {TOTAL}, {SUCCESS}, {SUCCESS_RATE},
    count(*) >= 5 AND 5 * sum(success) < 4 * count(*) AS alert
FROM windows GROUP BY 1, 2"""

STREAM_PAYER_SESSIONS = f"""WITH {LOG_ORDERS_CTE},
steps AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY payer ORDER BY arrived_at) AS pause
    FROM live WHERE payer IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES)
        OVER (PARTITION BY payer ORDER BY arrived_at) AS session
    FROM steps)
SELECT payer, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
    {TOTAL}, {SUCCESS}, {MONEY}
FROM numbered GROUP BY payer, session"""

STREAM_SILENT_PROVINCES = f"""WITH {LOG_ORDERS_CTE}
SELECT province_code, arrived_at AS silent_since, province_name,
    lead(arrived_at) OVER (PARTITION BY province_code ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT province_code, arrived_at FROM live) JOIN provinces USING (province_code)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM log))
    > silent_since + INTERVAL 30 MINUTES"""

STREAM_UNCONFIRMED_PAYMENTS = f"""
SELECT request_id, {utc_timestamp_sql("logged_at")} AS paid_at, count(*) AS notices
FROM payment_notices p
WHERE bussiness_rst = '0000' AND request_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM recharge_notices r
    WHERE r.bussiness_rst = '0000' AND r.request_id = p.request_id
        AND abs(epoch_us(r.logged_at) - epoch_us(p.logged_at)) <= 600000000)
GROUP BY 1, 2"""

SERVICE_LOG_SPLIT = f"""WITH {LOG_ORDERS_CTE}
SELECT service_name, arrived_at::DATE AS arrival_date, count(*) AS records, {VALUE_BYTES}
FROM parsed GROUP BY 1, 2"""
