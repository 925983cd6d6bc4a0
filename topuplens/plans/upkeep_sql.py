"""DuckDB SQL equivalents of the plans in :mod:`topuplens.plans.upkeep`."""

from topuplens.plans.inputs_sql import (
    ALL_ORDERS_CTE,
    MONEY,
    NAME,
    ARCHIVE_ORDERS_CTE,
    SUCCESS,
    TIMES_MS,
    TOTAL,
)
from topuplens.plans.streams_sql import increments_cte, named

RECHARGE_KPI_BACKFILL = f"""WITH {ARCHIVE_ORDERS_CTE}
SELECT day, hour, minute, province_code, {NAME}, {TOTAL}, {SUCCESS}, {MONEY}, {TIMES_MS}
FROM past LEFT JOIN provinces USING (province_code) GROUP BY 1, 2, 3, 4, 5"""

KPI_COUNTER_REBUILD = f"""WITH {ARCHIVE_ORDERS_CTE}, {named("past")}, {increments_cte("named")}
SELECT store_key, field_name,
    regexp_replace(sum(amount)::DECIMAL(28,2)::VARCHAR, '[.]00$', '') AS field_value
FROM increments GROUP BY 1, 2"""

LATE_ORDER_RESTATEMENT = f"""WITH {ALL_ORDERS_CTE}
SELECT day, province_code, {TOTAL}, {SUCCESS}, {MONEY}, {TIMES_MS}, count(*) FILTER (is_new) AS added,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'kept' END AS change
FROM every_order GROUP BY 1, 2"""

ORDER_STATUS_UPSERT = f"""WITH {ALL_ORDERS_CTE}
SELECT request_id, success, money, times_ms, province_code, count(*) OVER request AS notices,
    min(arrived_at) OVER request AS first_seen, max(arrived_at) OVER request AS last_seen
FROM every_order
WINDOW request AS (PARTITION BY request_id)
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY
    arrived_at DESC, success DESC, money DESC, times_ms DESC, province_code DESC NULLS LAST)"""
