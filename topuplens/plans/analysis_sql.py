"""DuckDB reference SQL for the queries in :mod:`topuplens.plans.analysis`."""

from topuplens.plans.inputs_sql import (
    MONEY,
    NAME,
    ARCHIVE_ORDERS_CTE,
    SUCCESS_RATE,
    SUCCESS,
    TOTAL,
    parse_decimal_sql,
    utc_timestamp_sql,
)

_TIMED = (
    f"{ARCHIVE_ORDERS_CTE}, timed AS (SELECT * FROM past WHERE started_at IS NOT NULL)"
)

_PROVINCE_HOURS = f"""{_TIMED},
hours AS (
    SELECT province_code, date_trunc('hour', started_at) AS hour_start, {TOTAL}, {SUCCESS}, {SUCCESS_RATE}
    FROM timed GROUP BY 1, 2)"""

FAILURE_CODE_BREAKDOWN = f"""WITH {ARCHIVE_ORDERS_CTE}
SELECT day, province_code, bussiness_rst AS result_code, count(*) FILTER (NOT ok) AS failures,
    failures / sum(count(*) FILTER (NOT ok)) OVER province_day AS share_of_failures,
    failures / sum(count(*)) OVER province_day AS share_of_orders
FROM past GROUP BY 1, 2, 3
WINDOW province_day AS (PARTITION BY day, province_code) QUALIFY failures > 0"""

FAILED_ORDER_RECOVERY = f"""WITH {_TIMED},
waits AS (
    SELECT failed.day, failed.province_code,
        epoch_ms(later.started_at) - epoch_ms(failed.started_at) AS wait
    FROM (SELECT * FROM timed WHERE NOT ok AND payer IS NOT NULL) failed
    ASOF LEFT JOIN (SELECT * FROM timed WHERE ok) later
        ON failed.payer = later.payer AND failed.started_at < later.started_at)
SELECT day, province_code, count(*) AS failures, count(*) FILTER (wait <= 3600000) AS recovered,
    recovered / failures AS recovery_rate, avg(wait) FILTER (wait <= 3600000) AS avg_wait_ms
FROM waits GROUP BY 1, 2"""

RECHARGE_AMOUNT_MIX = f"""WITH {ARCHIVE_ORDERS_CTE},
amounts AS (
    SELECT request_id[1:6] AS month, province_code, fee AS amount, {SUCCESS}, {MONEY}
    FROM past WHERE ok GROUP BY 1, 2, 3)
SELECT *, success / sum(success) OVER whole AS order_share,
    money::DOUBLE / nullif(sum(money) OVER whole, 0)::DOUBLE AS money_share
FROM amounts WINDOW whole AS (PARTITION BY month, province_code)"""

PAYER_RETENTION_COHORTS = f"""WITH {ARCHIVE_ORDERS_CTE},
paid AS (
    SELECT payer, success, money, date_trunc('week', started_at)::DATE AS week
    FROM past WHERE ok AND payer IS NOT NULL),
cohorts AS (
    SELECT payer, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM paid GROUP BY 1)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(DISTINCT payer) AS payers,
    {SUCCESS}, {MONEY}, payers / max(size) AS retention
FROM paid JOIN cohorts USING (payer) GROUP BY 1, 2"""

DURATION_PERCENTILES = f"""WITH {ARCHIVE_ORDERS_CTE},
sorted AS (
    SELECT day, province_code, count(*) AS n, list(times_ms ORDER BY times_ms) AS ms,
        count(*) FILTER (times_ms < 0) AS negative
    FROM past WHERE ok GROUP BY 1, 2)
SELECT day, province_code, n AS success, ms[1] AS min_ms, ms[(50 * n + 99) // 100] AS p50_ms,
    ms[(95 * n + 99) // 100] AS p95_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[n] AS max_ms,
    negative
FROM sorted"""

SLOWEST_ORDERS = f"""WITH {ARCHIVE_ORDERS_CTE}
SELECT day,
    row_number() OVER (PARTITION BY day
        ORDER BY times_ms DESC, request_id, province_code NULLS FIRST)::INT AS place,
    request_id, province_code, times_ms
FROM past WHERE ok QUALIFY place <= 10"""

PROVINCE_RANK_MOVEMENT = f"""WITH {_TIMED},
scores AS (
    SELECT day, started_at::DATE AS date, {NAME}, {SUCCESS}
    FROM timed LEFT JOIN provinces USING (province_code) GROUP BY 1, 2, 3),
places AS (
    SELECT *,
        row_number() OVER (PARTITION BY day ORDER BY success DESC, province_name DESC)::INT AS place
    FROM scores)
SELECT now.day, now.province_name, now.success, now.place, old.place AS previous_place,
    old.place - now.place AS places_gained,
    CASE WHEN now.place <= 10 THEN if(old.place <= 10, 'stayed', 'entered')
         ELSE if(old.place <= 10, 'left', 'outside') END AS top_ten
FROM places now
LEFT JOIN places old ON old.province_name = now.province_name AND old.date = now.date - 1"""

PROVINCE_OUTAGE_EPISODES = f"""WITH {_PROVINCE_HOURS},
bad AS (
    SELECT *, hour_start - INTERVAL 1 HOUR IS DISTINCT FROM
        lag(hour_start) OVER (PARTITION BY province_code ORDER BY hour_start) AS opens
    FROM hours WHERE total >= 3 AND success_rate < 0.5),
episodes AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY province_code ORDER BY hour_start) AS episode
    FROM bad)
SELECT province_code, min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*)::INT AS hours,
    sum(total)::BIGINT AS total, sum(total - success)::BIGINT AS failures,
    min(success_rate) AS worst_rate
FROM episodes GROUP BY province_code, episode"""

HOURLY_WEEK_OVER_WEEK = f"""WITH {_TIMED},
hours AS (
    SELECT date_trunc('hour', started_at) AS hour_start, {TOTAL}, {MONEY}, {SUCCESS_RATE}
    FROM timed GROUP BY 1)
SELECT now.*, coalesce(old.total, 0) AS prior_total, coalesce(old.money, 0) AS prior_money,
    old.success_rate AS prior_rate, now.total / old.total AS total_ratio,
    now.money::DOUBLE / nullif(old.money, 0)::DOUBLE AS money_ratio
FROM hours now LEFT JOIN hours old ON old.hour_start = now.hour_start - INTERVAL 168 HOURS"""

SUCCESS_RATE_CHANGE_BY_PROVINCE = f"""WITH {_TIMED},
days AS (
    SELECT date, province_code, {SUCCESS_RATE}, count(*) / sum(count(*)) OVER (PARTITION BY date) AS weight
    FROM (SELECT *, started_at::DATE AS date FROM timed) GROUP BY 1, 2),
pairs AS (
    SELECT coalesce(now.date, old.date + 1) AS date,
        coalesce(now.province_code, old.province_code) AS province_code,
        coalesce(now.weight, 0) AS w1, coalesce(old.weight, 0) AS w0,
        coalesce(now.success_rate, old.success_rate) AS r1,
        coalesce(old.success_rate, now.success_rate) AS r0
    FROM days now FULL JOIN days old
        ON old.date = now.date - 1 AND old.province_code IS NOT DISTINCT FROM now.province_code)
SELECT strftime(date, '%Y%m%d') AS day, province_code,
    (r1 - r0) * (w1 + w0) / 2 AS rate_effect, (w1 - w0) * (r1 + r0) / 2 AS mix_effect
FROM pairs WHERE date IN (SELECT date FROM days) AND date - 1 IN (SELECT date FROM days)"""

SUCCESS_RATE_SMOOTHING = f"""WITH RECURSIVE {_PROVINCE_HOURS},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY province_code ORDER BY hour_start) AS n FROM hours),
walk AS (
    SELECT province_code, hour_start, success_rate, NULL::DOUBLE AS baseline,
        success_rate AS smoothed, n
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT now.province_code, now.hour_start, now.success_rate, walk.smoothed,
        0.2 * now.success_rate + 0.8 * walk.smoothed, now.n
    FROM walk JOIN numbered now
        ON now.n = walk.n + 1 AND now.province_code IS NOT DISTINCT FROM walk.province_code)
SELECT * EXCLUDE (n) FROM walk"""


def _notices_per_request_sql(table: str) -> str:
    return f"""
    SELECT request_id, count(*) AS notices, sum({parse_decimal_sql("chargefee")}) AS money,
        count(*) - count({parse_decimal_sql("chargefee")}) AS unreadable
    FROM (SELECT DISTINCT request_id, chargefee, receive_notify_time FROM {table}
          WHERE bussiness_rst = '0000' AND request_id IS NOT NULL)
    GROUP BY 1"""


PAYMENT_RECHARGE_RECONCILIATION = f"""
WITH p AS ({_notices_per_request_sql("payment_notices")}),
r AS ({_notices_per_request_sql("recharge_notices")})
SELECT request_id, coalesce(p.notices, 0) AS payments, coalesce(r.notices, 0) AS recharges,
    coalesce(p.money, 0)::DECIMAL(28,2) AS paid, coalesce(r.money, 0)::DECIMAL(28,2) AS recharged,
    CASE WHEN r.notices IS NULL THEN 'paid_only'
         WHEN p.notices IS NULL THEN 'recharged_only'
         WHEN p.unreadable + r.unreadable > 0 THEN 'amount_unreadable'
         WHEN p.money <> r.money THEN 'amount_differs'
         ELSE 'matched' END AS status
FROM p FULL JOIN r USING (request_id)"""


def _first_success_sql(table: str) -> str:
    return f"""
    SELECT request_id, min({utc_timestamp_sql("logged_at")}) AS logged_at FROM {table}
    WHERE bussiness_rst = '0000' AND request_id IS NOT NULL GROUP BY 1"""


PAYMENT_FULFILMENT_DELAY = f"""
WITH delays AS (
    SELECT p.logged_at::DATE AS paid_date,
        (epoch_us(r.logged_at) - epoch_us(p.logged_at)) / 1000 AS ms
    FROM ({_first_success_sql("payment_notices")}) p
    LEFT JOIN ({_first_success_sql("recharge_notices")}) r USING (request_id))
SELECT paid_date, count(*) AS paid_requests, count(ms) AS recharged,
    count(*) FILTER (ms <= 60000) AS within_1m, count(*) FILTER (ms <= 600000) AS within_10m,
    avg(ms) AS avg_delay_ms, max(ms) AS max_delay_ms
FROM delays GROUP BY 1"""
