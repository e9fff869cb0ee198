"""What the loads leave behind with their default arguments, as DuckDB SQL. The tests compare the two."""

from kerbline.cdc.sql import CDC_SILVER_MERGE, FARE_IN_CENTS

HOURLY_TRIP_LOAD = """
SELECT unnest([1, 2]) AS run_no, count(*) AS staged_rows, unnest([count(*), 2 * count(*)]) AS appended_rows,
       count(*) AS appended_ids, count(*) AS merged_rows, CAST(sum(fare_amount) AS DECIMAL(20, 2)) AS merged_fare
FROM trips
WHERE date_trunc('hour', pickup_ts) = TIMESTAMP '2024-01-15 08:00:00'
"""

HOURLY_BACKFILL = """
SELECT trip_id, date_trunc('hour', pickup_ts) AS interval_start, pickup_ts, pu_zone_id, fare_amount
FROM trips
WHERE interval_start = TIMESTAMP '2024-01-15 08:00:00' OR CAST(pickup_ts AS DATE) BETWEEN '2024-01-16' AND '2024-01-18'
"""

UPSERT_TRIP_CORRECTIONS = f"""
WITH corrections AS (SELECT trip_id, pu_zone_id, {FARE_IN_CENTS} AS fare_amount FROM ({CDC_SILVER_MERGE}))
SELECT trip_id, pickup_ts, pu_zone_id, fare_amount, 1 AS loaded_run FROM trips ANTI JOIN corrections USING (trip_id)
UNION ALL
SELECT trip_id, pickup_ts, corrections.pu_zone_id, corrections.fare_amount, 1
FROM trips JOIN corrections USING (trip_id)
UNION ALL
SELECT trip_id, NULL, pu_zone_id, fare_amount, 2 FROM corrections ANTI JOIN trips USING (trip_id)
"""

INSERT_MISSING_TRIPS = f"""
WITH batch AS (
    SELECT trip_id, after_row.pu_zone_id, after_row.fare
    FROM trip_cdc
    WHERE op IN ('r', 'c') AND after_row IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY lsn) = 1
)
SELECT trip_id, pu_zone_id, fare_amount, false AS inserted FROM trips
UNION ALL
SELECT trip_id, pu_zone_id, {FARE_IN_CENTS}, true FROM batch ANTI JOIN trips USING (trip_id)
"""

OVERLAPPING_INTERVAL_LOAD = """
WITH runs(run_no, since, until) AS (
    VALUES (1, TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-15 08:45:00'),
           (2, TIMESTAMP '2024-01-15 08:30:00', TIMESTAMP '2024-01-15 09:30:00'),
           (3, TIMESTAMP '2024-01-15 09:15:30', TIMESTAMP '2024-02-01 00:00:00'),
           (4, TIMESTAMP '2024-01-15 08:30:00', TIMESTAMP '2024-01-15 09:00:00')
)
SELECT trip_id, pickup_ts, pu_zone_id, fare_amount, min(run_no) AS loaded_run,
       count(*) FILTER (run_no <> 2) AS staged_copies
FROM trips JOIN runs ON pickup_ts >= since AND pickup_ts < until
GROUP BY ALL
"""
