"""What the event log queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

from kerbline.trips.sql import TRIP_EVENTS

TRIP_LOG_PARSE = r"""
WITH split AS (
    SELECT log_partition, log_offset, CASE WHEN contains(line, ':') THEN split_part(line, ':', 1) END AS event_key,
           substr(line, strpos(line, ':') + 1) AS body
    FROM trip_log
),
objects AS (
    SELECT *, CASE WHEN event_key IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS j
    FROM split
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(j ->> 'event_ts', '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,3})?')
                   THEN TRY_CAST(j ->> 'event_ts' AS TIMESTAMP) END AS event_ts,
           CASE WHEN event_ts IS NOT NULL THEN j END AS event
    FROM objects
)
SELECT log_partition, log_offset, event_key,
       CASE WHEN json_type(event, '$.trip_id') = 'VARCHAR' THEN event ->> 'trip_id' END AS trip_id,
       CASE WHEN json_type(event, '$.city') = 'VARCHAR' THEN event ->> 'city' END AS city,
       CASE WHEN json_type(event, '$.fare') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(event ->> 'fare' AS DOUBLE) END AS fare,
       event_ts,
       CASE WHEN event_key IS NULL THEN 'no_key' WHEN j IS NULL THEN 'bad_json'
            WHEN event_ts IS NULL THEN 'bad_time' END AS problem
FROM timed
"""

ACCEPTED_EVENTS = f"""
SELECT *, date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM ({TRIP_LOG_PARSE})
WHERE problem IS NULL
"""

CITY_FARES_STREAM = f"""
SELECT window_start, window_end, city, sum(fare) AS total_fare, count(*) AS trips
FROM ({ACCEPTED_EVENTS})
GROUP BY window_start, window_end, city
QUALIFY window_end <= max(max(event_ts)) OVER () - INTERVAL 5 SECOND
"""

RAW_TRIPS_TO_CITY_WINDOWS = f"""
WITH events AS (
    SELECT city, CAST(CAST(fare AS VARCHAR) AS DECIMAL(10, 2)) AS cents, date_trunc('second', event_ts) AS sent_ts,
           date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM ({TRIP_EVENTS})
    WHERE event_ts >= TIMESTAMP '2024-01-01' AND event_ts < TIMESTAMP '2024-02-01'
)
SELECT window_start, window_end, city, CAST(sum(cents) AS DOUBLE) AS total_fare, count(*) AS trips
FROM events
GROUP BY window_start, window_end, city
QUALIFY window_end <= max(max(sent_ts)) OVER () - INTERVAL 5 SECOND
"""

EVENT_DISORDER_PROFILE = f"""
WITH delays AS (
    SELECT log_partition,
           epoch_ms(max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset)) - epoch_ms(event_ts) AS delay
    FROM ({ACCEPTED_EVENTS})
)
SELECT log_partition, count(*) AS events, count(*) FILTER (delay > 0) AS out_of_order,
       count(*) FILTER (delay > 5000) AS beyond_5s, max(delay) AS max_delay_ms
FROM delays
GROUP BY log_partition
"""

WATERMARK_DELAY_TRADEOFF = f"""
WITH judged AS (
    SELECT window_end, max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS latest
    FROM ({ACCEPTED_EVENTS})
)
SELECT delay_seconds, count(latest) AS events,
       count(*) FILTER (window_end <= latest - to_seconds(delay_seconds)) AS late_events,
       late_events / nullif(events, 0) AS late_share
FROM unnest([0, 5, 30, 60, 600, 3600]) AS candidates(delay_seconds) LEFT JOIN judged ON true
GROUP BY delay_seconds
"""

CONSUMER_LAG = """
SELECT log_partition, max(log_offset) + 1 AS end_offset,
       coalesce(min(log_offset) FILTER (appended_at >= '2024-01-15 10:00:00'), end_offset) AS committed_offset,
       end_offset - committed_offset AS lag, end_offset - min(log_offset) AS lag_after_reset
FROM trip_log
GROUP BY log_partition
"""

LOG_REPLAY = """
SELECT unnest(['first', 'replayed']) AS run, log_partition, count(*) AS records, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS characters
FROM trip_log
GROUP BY log_partition
UNION ALL
SELECT DISTINCT 'resumed', log_partition, 0, NULL, NULL, 0 FROM trip_log
"""

COMPACT_TRIP_LOG = """
SELECT log_partition, event_key, log_offset, substr(line, strpos(line, ':') + 1) AS event_value,
       count(*) OVER same_key - 1 AS superseded
FROM (SELECT *, split_part(line, ':', 1) AS event_key FROM trip_log WHERE contains(line, ':'))
WINDOW same_key AS (PARTITION BY log_partition, event_key)
QUALIFY log_offset = max(log_offset) OVER same_key
"""

# Which partition a key goes to depends on the hash function, so that column is left out.
EVENTS_PER_KEY_CHOICE = f"""
WITH events AS ({ACCEPTED_EVENTS}),
counted(key_choice, n) AS (
    SELECT 'trip_id', count(*) FROM events GROUP BY trip_id UNION ALL SELECT 'city', count(*) FROM events GROUP BY city
)
SELECT key_choice, CAST(sum(n) AS BIGINT) AS events, count(*) AS key_count, max(n) AS largest_key_events,
       max(n) / sum(n) AS largest_key_share
FROM counted
GROUP BY key_choice
"""
