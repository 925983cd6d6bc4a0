"""DuckDB SQL equivalents of the plans in :mod:`topuplens.plans.kpis`."""

from topuplens.plans.inputs_sql import (
    AVG_MS,
    ALL_ORDERS_CTE,
    LOG_ORDERS_CTE,
    MONEY,
    NAME,
    ARCHIVE_ORDERS_CTE,
    SUCCESS_RATE,
    SUCCESS,
    TIMES_MS,
    TOTAL,
    orders,
    parsed_messages_cte,
)

_SUMS = f"{TOTAL}, {SUCCESS}, {MONEY}, {TIMES_MS}"

KPI_DAY_OVERVIEW = f"WITH {LOG_ORDERS_CTE} SELECT day, {_SUMS}, {SUCCESS_RATE}, {AVG_MS} FROM live GROUP BY 1"

KPI_HOUR_SUCCESS = f"""WITH {LOG_ORDERS_CTE}
SELECT day, hour, {TOTAL}, {SUCCESS}, {SUCCESS_RATE} FROM live GROUP BY 1, 2"""

KPI_MINUTE_MONEY = f"""WITH {LOG_ORDERS_CTE}
SELECT day, hour, minute, {SUCCESS}, {MONEY} FROM live GROUP BY 1, 2, 3"""

KPI_PROVINCE_SUCCESS = f"""WITH {LOG_ORDERS_CTE}
SELECT day, province_code, {NAME}, {TOTAL}, {SUCCESS}, {SUCCESS_RATE}
FROM live LEFT JOIN provinces USING (province_code) GROUP BY 1, 2, 3"""

KPI_CHANNEL_OVERVIEW = f"""WITH {LOG_ORDERS_CTE}
SELECT day, body ->> '$.channel' AS channel, {_SUMS}, {SUCCESS_RATE}, {AVG_MS} FROM live GROUP BY 1, 2"""

KPI_SETTLED_OVERVIEW = f"""WITH {ALL_ORDERS_CTE},
settled AS (
    SELECT DISTINCT ON (request_id) * FROM every_order
    ORDER BY arrived_at DESC, success DESC, money DESC, times_ms DESC)
SELECT day, {_SUMS}, {SUCCESS_RATE}, {AVG_MS} FROM settled GROUP BY 1"""

KPI_LANDED_OVERVIEW = f"""
WITH copies AS (SELECT msg_value, unnest(range(n)) FROM landed_values),
{parsed_messages_cte("copies", "parsed")}, {orders("parsed", "landed")}
SELECT day, {_SUMS}, {SUCCESS_RATE}, {AVG_MS} FROM landed GROUP BY 1"""

KPI_ALL_GRAINS = f"""WITH {ARCHIVE_ORDERS_CTE}
SELECT 'minute' AS grain, day, hour, minute, NULL::VARCHAR AS province_code, {_SUMS}
FROM past GROUP BY day, hour, minute
UNION ALL SELECT 'hour', day, hour, NULL, NULL, {_SUMS} FROM past GROUP BY day, hour
UNION ALL SELECT 'day', day, NULL, NULL, NULL, {_SUMS} FROM past GROUP BY day
UNION ALL SELECT 'province', day, NULL, NULL, province_code, {_SUMS}
FROM past GROUP BY day, province_code"""


def _top_ten_sql(order_by: str) -> str:
    return f"""WITH {ARCHIVE_ORDERS_CTE},
candidates AS (
    SELECT day, province_code, {NAME}, {TOTAL}, {SUCCESS}, {SUCCESS_RATE}
    FROM past LEFT JOIN provinces USING (province_code) GROUP BY 1, 2, 3)
SELECT day,
    row_number() OVER (PARTITION BY day
        ORDER BY {order_by}, province_name DESC, province_code DESC NULLS LAST)::INT AS place,
    * EXCLUDE (day)
FROM candidates QUALIFY place <= 10"""


TOP_PROVINCES_BY_SUCCESS = _top_ten_sql("success DESC")

TOP_PROVINCES_BY_RATE = _top_ten_sql("success_rate DESC, total DESC")

KPI_RUNNING_TOTALS_BY_BATCH = f"""WITH {LOG_ORDERS_CTE},
batches AS (
    SELECT day, time_bucket(INTERVAL 2 SECONDS, arrived_at) AS batch_start, {_SUMS}
    FROM live GROUP BY 1, 2)
SELECT day, batch_start, total AS added,
    (sum(total) OVER so_far)::BIGINT AS total,
    (sum(success) OVER so_far)::BIGINT AS success,
    (sum(money) OVER so_far)::DECIMAL(28,2) AS money,
    (sum(times_ms) OVER so_far)::BIGINT AS times_ms
FROM batches WINDOW so_far AS (PARTITION BY day ORDER BY batch_start)"""

KPI_MINUTE_DASHBOARD = f"""WITH {LOG_ORDERS_CTE},
busy AS (
    SELECT date_trunc('minute', started_at) AS minute_start, {_SUMS}
    FROM live WHERE started_at IS NOT NULL GROUP BY 1),
grid AS (
    SELECT midnight + to_minutes(unnest(range(1440))) AS minute_start
    FROM (SELECT DISTINCT minute_start::DATE::TIMESTAMP AS midnight FROM busy))
SELECT minute_start, coalesce(total, 0) AS total, coalesce(success, 0) AS success,
    coalesce(money, 0) AS money,
    coalesce(sum(money) OVER today, 0)::DECIMAL(28,2) AS money_today,
    sum(success) OVER recent / sum(total) OVER recent AS rate_15m
FROM grid LEFT JOIN busy USING (minute_start)
WINDOW today AS (PARTITION BY minute_start::DATE ORDER BY minute_start),
    recent AS (ORDER BY minute_start RANGE INTERVAL 14 MINUTES PRECEDING)"""

KPI_WEEK_MONTH_ROLLUP = f"""WITH {ALL_ORDERS_CTE},
named AS (
    SELECT started_at, success, money, times_ms, {NAME}, unnest(['week', 'month']) AS period
    FROM every_order LEFT JOIN provinces USING (province_code) WHERE started_at IS NOT NULL)
SELECT period, date_trunc(period, started_at)::DATE AS period_start, province_name,
    {TOTAL}, {SUCCESS}, {MONEY}, {SUCCESS_RATE}, {AVG_MS}
FROM named GROUP BY period, period_start, ROLLUP (province_name)"""
