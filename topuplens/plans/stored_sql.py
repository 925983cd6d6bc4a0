"""DuckDB SQL equivalents of the plans in :mod:`topuplens.plans.stored`."""

from topuplens.plans.inputs_sql import parse_decimal_sql

_USABLE = f"""
entries AS (
    SELECT split_part(store_key, ':', 1) AS prefix, split_part(store_key, ':', 2) AS day,
        regexp_replace(store_key, '^[^:]*:[0-9]{{8}}', '') AS kind, field_name AS field,
        if(regexp_full_match(field_value, '-?[0-9]+'), TRY_CAST(field_value AS BIGINT), NULL) AS n,
        {parse_decimal_sql("field_value")} AS fee
    FROM counter_store
    WHERE regexp_full_match(store_key, '[^:]*:[0-9]{{8}}(|:m|:total|:success|:success:z)')),
labelled AS (
    SELECT *, unnest(CASE
        WHEN kind = '' AND field IN ('total', 'success', 'money', 'times')
            THEN {{'grain': 'day', 'slot': NULL::VARCHAR, 'measure': field}}
        WHEN kind = '' AND regexp_full_match(field, '(total|success)-[0-9]{{2}}')
            THEN {{'grain': 'hour', 'slot': right(field, 2), 'measure': split_part(field, '-', 1)}}
        WHEN kind = ':m' AND regexp_full_match(field, '[sm]-[0-9]{{4}}')
            THEN {{'grain': 'minute', 'slot': right(field, 4),
                   'measure': if(field[1] = 's', 'success', 'money')}}
        WHEN kind IN (':total', ':success', ':success:z')
            THEN {{'grain': 'province', 'slot': field, 'measure': kind[2:]}}
        END)
    FROM entries),
usable AS (
    SELECT * FROM labelled
    WHERE (measure = 'money' AND fee IS NOT NULL) OR (measure <> 'money' AND n IS NOT NULL))"""

STORE_KPI_READ = f"""WITH {_USABLE}
SELECT prefix, day, grain, slot, max(n) FILTER (measure = 'total') AS total,
    max(n) FILTER (measure = 'success') AS success,
    (max(fee) FILTER (measure = 'money'))::DECIMAL(28,2) AS money,
    max(n) FILTER (measure = 'times') AS times_ms,
    success / nullif(total, 0) AS success_rate, times_ms / nullif(success, 0) AS avg_ms
FROM usable WHERE kind <> ':success:z' GROUP BY 1, 2, 3, 4"""

STORE_TOP_PROVINCES = f"""WITH {_USABLE}
SELECT prefix, day,
    row_number() OVER (PARTITION BY prefix, day ORDER BY z.n DESC, field DESC)::INT AS place,
    field AS province_name, z.n AS success, t.n AS total, z.n / nullif(t.n, 0) AS success_rate
FROM (SELECT * FROM usable WHERE kind = ':success:z') z
LEFT JOIN (SELECT * FROM usable WHERE kind = ':total') t USING (prefix, day, field)
QUALIFY place <= 10"""


def _sum_measure_sql(grain: str, measure: str) -> str:
    column, sql_type = (
        ("fee", "DECIMAL(28,2)") if measure == "money" else ("n", "BIGINT")
    )
    predicate = f"grain = '{grain}' AND measure = '{measure}'"
    return f"coalesce(sum({column}) FILTER ({predicate}), 0)::{sql_type}"


STORE_CONSISTENCY_AUDIT = f"""WITH {_USABLE}
SELECT prefix, day,
    {_sum_measure_sql("day", "total")} AS day_total,
    {_sum_measure_sql("hour", "total")} AS hour_total,
    {_sum_measure_sql("province", "total")} AS province_total,
    {_sum_measure_sql("day", "success")} AS day_success,
    {_sum_measure_sql("hour", "success")} AS hour_success,
    {_sum_measure_sql("province", "success")} AS province_success,
    {_sum_measure_sql("province", "success:z")} AS ranking_success,
    {_sum_measure_sql("minute", "success")} AS minute_success,
    {_sum_measure_sql("day", "money")} AS day_money,
    {_sum_measure_sql("minute", "money")} AS minute_money,
    day_total = hour_total AND day_total = province_total AND day_success = hour_success
        AND day_success = province_success AND day_success = ranking_success
        AND day_success = minute_success AND day_money = minute_money AS consistent
FROM usable GROUP BY 1, 2"""
