"""DuckDB reference SQL for the queries in :mod:`topuplens.plans.intake`."""

from topuplens.plans.inputs_sql import (
    LOG_ORDERS_CTE,
    MONEY,
    ARCHIVE_ORDERS_CTE,
    SUCCESS,
    TOTAL,
    orders,
    parsed_messages_cte,
)

NOTICE_FIELD_PARSE = f"""WITH {LOG_ORDERS_CTE}
SELECT topic, partition_id, msg_offset, is_object, service_name, bussiness_rst, request_id,
    province_code, chargefee, receive_notify_time
FROM parsed"""

RECHARGE_ORDER_EXTRACT = f"""WITH {LOG_ORDERS_CTE}
SELECT topic, partition_id, msg_offset, request_id, day, hour, minute, province_code, success,
    money, times_ms
FROM live"""

REJECTED_RECORD_QUARANTINE = f"""WITH {LOG_ORDERS_CTE}
SELECT topic, partition_id, msg_offset, category AS reason, msg_value
FROM live_classified WHERE category NOT IN ('order', 'other_service')"""

REJECTED_RECORD_REPAIR = rf"""WITH {LOG_ORDERS_CTE},
unwrapped AS (
    SELECT topic, partition_id, msg_offset, category AS reason,
        regexp_replace(msg_value, '^[^{{\["]+[{{]', '{{') AS msg_value
    FROM live_classified WHERE category NOT IN ('order', 'other_service')),
{parsed_messages_cte("unwrapped", "reread")},
mended AS (
    SELECT * REPLACE (
        regexp_replace(chargefee, '^[¥￥]|元$', '', 'g') AS chargefee,
        if(regexp_full_match(receive_notify_time, '\d{{14}}|\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'),
            translate(receive_notify_time, '- T:', '') || '000', receive_notify_time
        ) AS receive_notify_time)
    FROM reread),
{orders("mended", "recovered")}
SELECT topic, partition_id, msg_offset, reason, request_id, day, hour, minute, province_code,
    success, money, times_ms
FROM recovered"""

INTAKE_QUALITY_BY_HOUR = f"""WITH {LOG_ORDERS_CTE}
SELECT topic, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
    count(*) FILTER (category = 'order') AS orders,
    count(*) FILTER (category = 'other_service') AS other_service,
    count(*) FILTER (category = 'malformed_json') AS malformed_json,
    count(*) FILTER (category = 'service_name_missing') AS service_name_missing,
    count(*) FILTER (category = 'request_id_too_short') AS request_id_too_short,
    count(*) FILTER (category = 'money_invalid') AS money_invalid,
    count(*) FILTER (category = 'time_invalid') AS time_invalid,
    count(*) FILTER (category NOT IN ('order', 'other_service')) / count(*) AS reject_rate
FROM live_classified GROUP BY 1, 2"""

JSON_FIELD_DRIFT = f"""WITH {LOG_ORDERS_CTE},
members AS (
    SELECT service_name, arrived_at, objects, unnest(json_keys(body)) AS member_name,
        json_type(unnest(json_extract(body, '$.*'))) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY service_name) AS objects
          FROM parsed WHERE is_object))
SELECT service_name, member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(coalesce(kind, 'null')) END AS json_type,
    count(*) AS records, count(*) / max(objects) AS share,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members GROUP BY 1, 2, 3"""

UNKNOWN_PROVINCE_CODES = f"""WITH {ARCHIVE_ORDERS_CTE}
SELECT province_code, {TOTAL}, {SUCCESS}, {MONEY}, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen, count(*) / (SELECT count(*) FROM past) AS share
FROM past ANTI JOIN provinces USING (province_code) GROUP BY 1"""

PROVINCE_CODE_REPAIR = f"""WITH {LOG_ORDERS_CTE},
unlisted AS (
    SELECT province_code, {TOTAL}, {SUCCESS}, {MONEY}
    FROM live ANTI JOIN provinces USING (province_code) GROUP BY 1)
SELECT u.province_code, p.province_code AS listed_code, province_name, total, success, money
FROM unlisted u JOIN provinces p
    ON ltrim(trim(u.province_code, ' '), '0') = ltrim(trim(p.province_code, ' '), '0')
QUALIFY count(*) OVER (PARTITION BY u.province_code) = 1"""

REPEATED_REQUEST_OVERCOUNT = f"""WITH {LOG_ORDERS_CTE}
SELECT request_id, count(*) AS notices, sum(success)::BIGINT AS successes,
    count(DISTINCT success) = 2 AS conflicting,
    coalesce(sum(money) FILTER (ok) - max(money) FILTER (ok), 0)::DECIMAL(28,2) AS excess_money,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM live GROUP BY 1 HAVING count(*) > 1"""

ARRIVAL_LATENESS_PROFILE = f"""WITH {LOG_ORDERS_CTE},
late AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM live WHERE started_at IS NOT NULL)
SELECT day,
    CASE WHEN seconds < 0 THEN 'early' WHEN seconds < 60 THEN 'under_1m'
         WHEN seconds < 600 THEN 'under_10m' WHEN seconds < 3600 THEN 'under_1h'
         WHEN seconds < 86400 THEN 'under_1d' ELSE 'older' END AS band,
    {TOTAL}, {MONEY},
    sum(count(*)) OVER (PARTITION BY day ORDER BY min(seconds))
        / sum(count(*)) OVER (PARTITION BY day) AS cumulative_share
FROM late GROUP BY 1, 2"""

LANDED_VALUE_COUNTS = """
WITH old AS (SELECT msg_value, sum(n)::BIGINT AS n FROM landed_values GROUP BY 1),
new AS (SELECT msg_value, count(*) AS n FROM topic_log GROUP BY 1)
SELECT coalesce(old.msg_value, new.msg_value) AS msg_value, coalesce(old.n, 0) AS landed,
    coalesce(new.n, 0) AS logged, landed + logged AS total
FROM old FULL JOIN new ON old.msg_value IS NOT DISTINCT FROM new.msg_value"""
