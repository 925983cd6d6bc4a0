"""DuckDB SQL equivalents of the plans in :mod:`topuplens.plans.positions`."""

from topuplens.plans.inputs_sql import (
    LOG_ORDERS_CTE,
    MONEY,
    TOTAL,
    VALUE_BYTES,
    utc_timestamp_sql,
)

_HELD = """held AS (
    SELECT topic, partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM topic_log GROUP BY 1, 2)"""

BATCH_OFFSET_RANGES = f"""
SELECT time_bucket(INTERVAL 2 SECONDS, {utc_timestamp_sql("broker_time")}) AS batch_start, topic, partition_id,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS records
FROM topic_log GROUP BY 1, 2, 3"""

PARTITION_PEAK_LOAD = f"""
WITH volume AS (
    SELECT topic, partition_id, count(*) AS records, {VALUE_BYTES},
        count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
        max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets
    FROM topic_log GROUP BY 1, 2),
peak AS (
    SELECT DISTINCT ON (topic, partition_id) topic, partition_id,
        date_trunc('second', {utc_timestamp_sql("broker_time")}) AS peak_second, count(*) AS peak_records
    FROM topic_log GROUP BY 1, 2, 3 ORDER BY peak_records DESC, peak_second),
hottest AS (
    SELECT DISTINCT ON (topic, partition_id) topic, partition_id, msg_key, count(*) AS n
    FROM topic_log WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3 ORDER BY n DESC, msg_key)
SELECT volume.*, peak_second, peak_records, msg_key AS top_key, coalesce(n, 0) AS top_key_records
FROM volume JOIN peak USING (topic, partition_id) LEFT JOIN hottest USING (topic, partition_id)"""

RESUME_OFFSETS_FROM_HASHES = f"""WITH {_HELD},
decoded AS (
    SELECT hash_key, field_name,
        (SELECT max(topic) FROM held WHERE starts_with(hash_key, topic || '-')) AS topic,
        if(regexp_full_match(field_name, '[0-9]{{1,18}}'), TRY_CAST(field_name AS BIGINT), NULL)
            AS partition_id,
        if(regexp_full_match(field_value, '[0-9]{{1,18}}'), TRY_CAST(field_value AS BIGINT), NULL)
            AS next_offset
    FROM offset_hashes)
SELECT hash_key, field_name, topic, substr(hash_key, length(topic) + 2) AS group_id, partition_id,
    next_offset,
    CASE WHEN partition_id IS NULL OR next_offset IS NULL THEN 'unreadable'
         WHEN lowest IS NULL THEN 'unknown_partition'
         WHEN next_offset < lowest THEN 'expired'
         WHEN next_offset > highest + 1 THEN 'ahead'
         ELSE 'valid' END AS state
FROM decoded LEFT JOIN held USING (topic, partition_id)"""

CONSUMER_GROUP_LAG = f"""
SELECT group_id, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
    end_offset - next_offset AS offset_lag, count(*) FILTER (msg_offset >= next_offset) AS unread,
    min({utc_timestamp_sql("broker_time")}) FILTER (msg_offset >= next_offset) AS oldest_unread
FROM stored_offsets LEFT JOIN topic_log USING (topic, partition_id) GROUP BY 1, 2, 3, 4"""

CONSUMER_STARTING_OFFSETS = f"""WITH {_HELD},
stored AS (
    SELECT 'raw-loader' AS group_id, held.*, next_offset AS stored_offset
    FROM held LEFT JOIN (SELECT * FROM stored_offsets WHERE group_id = 'raw-loader')
        USING (topic, partition_id)
    UNION ALL
    SELECT 'kpi-main', held.*, TRY_CAST(field_value AS BIGINT)
    FROM held LEFT JOIN offset_hashes
        ON hash_key = topic || '-kpi-main' AND field_name = partition_id::VARCHAR
        AND regexp_full_match(field_value, '[0-9]{{1,18}}'))
SELECT group_id, topic, partition_id, stored_offset,
    if(stored_offset > lowest, stored_offset, lowest) AS begin_offset, highest + 1 AS end_offset,
    if(begin_offset < end_offset, end_offset - begin_offset, 0) AS backlog_offsets,
    if(stored_offset < lowest, lowest - stored_offset, 0) AS expired_offsets
FROM stored"""

CONSUMER_THROUGHPUT_BY_HOUR = f"""
WITH ranges AS (
    SELECT *, greatest(until_offset - from_offset, 0) AS width,
        sum(width) OVER (PARTITION BY group_id, batch_time)::BIGINT AS batch_size
    FROM (SELECT DISTINCT * FROM batch_ranges))
SELECT group_id, date_trunc('hour', {utc_timestamp_sql("batch_time")}) AS hour_start,
    count(DISTINCT batch_time) AS batches,
    count(DISTINCT batch_time) FILTER (batch_size = 0) AS empty_batches,
    sum(width)::BIGINT AS offsets, max(batch_size) AS largest_batch, max(width) AS widest_range
FROM ranges GROUP BY 1, 2"""

LOG_RETENTION_PLAN = f"""WITH {_HELD},
entries AS (
    SELECT 'table' AS store, group_id, topic, partition_id::VARCHAR AS field_name, next_offset
    FROM stored_offsets
    UNION ALL SELECT 'hash', group_id, topic, field_name, next_offset
    FROM ({RESUME_OFFSETS_FROM_HASHES})),
starts AS (
    SELECT group_id, held.topic, partition_id, coalesce(max(next_offset) FILTER (
        entries.topic = held.topic AND field_name = partition_id::VARCHAR), lowest) AS next_offset
    FROM held JOIN entries ON entries.topic = held.topic OR group_id IN ('kpi-main', 'raw-loader')
    GROUP BY store, group_id, held.topic, partition_id, lowest),
slowest AS (
    SELECT DISTINCT ON (topic, partition_id) * FROM starts ORDER BY next_offset, group_id)
SELECT topic, partition_id, group_id AS slowest_group, next_offset AS keep_from,
    count(*) AS records, {VALUE_BYTES},
    count(*) FILTER (msg_offset < next_offset) AS droppable_records,
    coalesce(sum(strlen(msg_value)) FILTER (msg_offset < next_offset), 0)::BIGINT AS droppable_bytes
FROM topic_log LEFT JOIN slowest USING (topic, partition_id) GROUP BY 1, 2, 3, 4"""

DAY_REPLAY_RANGES = f"""WITH {LOG_ORDERS_CTE}
SELECT day, topic, partition_id, min(msg_offset) AS from_offset,
    max(msg_offset) + 1 AS until_offset, count(*) AS orders
FROM live GROUP BY 1, 2, 3"""

CATCH_UP_BATCH_PLAN = f"""WITH {_HELD},
backlog AS (
    SELECT topic, partition_id, greatest(lowest, coalesce(next_offset, lowest)) AS origin, highest
    FROM held LEFT JOIN (SELECT * FROM stored_offsets WHERE group_id = 'raw-loader')
        USING (topic, partition_id))
SELECT topic, partition_id, batch_no, origin + 2000 * batch_no AS from_offset,
    least(origin + 2000 * batch_no + 2000, highest + 1) AS until_offset, count(*) AS records,
    {VALUE_BYTES}
FROM (SELECT *, (msg_offset - origin) // 2000 AS batch_no
      FROM topic_log JOIN backlog USING (topic, partition_id) WHERE msg_offset >= origin)
GROUP BY 1, 2, 3, 4, 5"""

OFFSET_RANGE_AUDIT = """
WITH ranges AS (SELECT DISTINCT * FROM batch_ranges WHERE until_offset > from_offset),
points AS (
    SELECT DISTINCT group_id, topic, partition_id, unnest([from_offset, until_offset]) AS point
    FROM ranges),
depths AS (
    SELECT p.group_id, p.topic, p.partition_id, point, count(r.from_offset) AS reads
    FROM points p LEFT JOIN ranges r
        ON p.group_id = r.group_id AND p.topic = r.topic AND p.partition_id = r.partition_id
        AND r.from_offset <= point AND point < r.until_offset
    GROUP BY 1, 2, 3, 4),
pieces AS (
    SELECT *, lead(point) OVER along AS next_point, least(reads, 2) AS class,
        row_number() OVER along - row_number() OVER (
            PARTITION BY group_id, topic, partition_id, least(reads, 2) ORDER BY point) AS run
    FROM depths WINDOW along AS (PARTITION BY group_id, topic, partition_id ORDER BY point))
SELECT group_id, topic, partition_id, min(point) AS from_offset, max(next_point) AS until_offset,
    if(class = 0, 'skipped', 'repeated') AS kind, max(reads) AS max_reads
FROM pieces WHERE class <> 1 AND next_point IS NOT NULL
GROUP BY group_id, topic, partition_id, class, run"""

REPLAY_DOUBLE_COUNT = f"""WITH {LOG_ORDERS_CTE},
ranges AS (SELECT DISTINCT * FROM batch_ranges),
offered AS (
    SELECT topic, partition_id, msg_offset, day, money,
        unnest((SELECT list(DISTINCT group_id) FROM ranges)) AS group_id
    FROM live),
weighed AS (
    SELECT *, (SELECT count(*) FROM ranges r
        WHERE r.group_id = o.group_id AND r.topic = o.topic AND r.partition_id = o.partition_id
            AND r.from_offset <= o.msg_offset AND o.msg_offset < r.until_offset) AS reads
    FROM offered o)
SELECT group_id, day, {TOTAL}, {MONEY}, sum(reads)::BIGINT AS counted_total,
    sum(money::DECIMAL(28,2) * reads)::DECIMAL(28,2) AS counted_money,
    count(*) FILTER (reads = 0) AS missed, count(*) FILTER (reads > 1) AS replayed
FROM weighed GROUP BY 1, 2"""

CONSUMER_PROCESSING_DELAY = f"""
WITH offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM batch_ranges)) AS group_id
    FROM topic_log),
waited AS (
    SELECT *, floor(((SELECT epoch_us(min(batch_time)) FROM batch_ranges r
        WHERE r.group_id = o.group_id AND r.topic = o.topic AND r.partition_id = o.partition_id
            AND r.from_offset <= o.msg_offset AND o.msg_offset < r.until_offset)
        - epoch_us(broker_time)) / 1000)::BIGINT AS delay
    FROM offered o),
hours AS (
    SELECT group_id, date_trunc('hour', {utc_timestamp_sql("broker_time")}) AS arrival_hour, count(*) AS records,
        count(delay) AS processed, count(*) FILTER (delay <= 2000) AS on_time,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM waited GROUP BY 1, 2)
SELECT * EXCLUDE (delays), delays[(50 * processed + 99) // 100] AS p50_ms,
    delays[(95 * processed + 99) // 100] AS p95_ms, delays[processed] AS max_ms
FROM hours"""

OFFSET_COMMIT_UPSERT = f"""
WITH commits AS (
    SELECT DISTINCT ON (group_id, topic, partition_id) *
    FROM batch_ranges ORDER BY batch_time DESC, until_offset DESC)
SELECT group_id, topic, partition_id, coalesce(until_offset, old.next_offset) AS next_offset,
    old.next_offset AS previous_offset, {utc_timestamp_sql("batch_time")} AS committed_at,
    CASE WHEN old.next_offset IS NULL THEN 'inserted'
         WHEN until_offset IS NULL THEN 'kept' ELSE 'replaced' END AS change
FROM stored_offsets old FULL JOIN commits USING (group_id, topic, partition_id)"""
