"""What the trip queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

ZONE_CITIES = "SELECT locationid, borough AS city FROM zone_lookup WHERE borough NOT IN ('Unknown', 'N/A')"

NORMALISE_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, pulocationid AS pu_zone_id,
       dolocationid AS do_zone_id, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passengers,
       trip_distance AS distance_mi, fare_amount, tip_amount, total_amount,
       TRY_CAST(payment_type AS INTEGER) AS payment_type, CAST(tpep_pickup_datetime AS DATE) AS dt
FROM trips_raw
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
"""

# Ids and derived drivers are not stated. Going through text rounds a number as it is written, not as it is stored.
LOADED_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, pulocationid AS pu_zone_id,
       dolocationid AS do_zone_id, CAST(trunc(passenger_count) AS SMALLINT) AS passengers,
       trip_distance::VARCHAR::DECIMAL(8, 2) AS distance_mi, fare_amount::VARCHAR::DECIMAL(10, 2) AS fare_amount,
       tip_amount::VARCHAR::DECIMAL(10, 2) AS tip_amount, total_amount::VARCHAR::DECIMAL(10, 2) AS total_amount,
       CAST(payment_type AS SMALLINT) AS payment_type
FROM trips_raw
WHERE COLUMNS('locationid|datetime') IS NOT NULL
  AND coalesce(trunc(COLUMNS('passenger_count|payment_type')), 0) BETWEEN -32768 AND 32767
  AND coalesce(abs(COLUMNS('_amount')), 0) < 99999999.995
  AND coalesce(abs(trip_distance), 0) < 999999.995
"""

ENRICHED_TRIPS = f"""
SELECT pulocationid AS zone_id, city, total_amount AS fare, tpep_pickup_datetime AS pickup_ts
FROM trips_raw JOIN ({ZONE_CITIES}) AS zones ON locationid = pulocationid
WHERE total_amount BETWEEN 0 AND 500
"""

# The exact figures that the sketches estimate.
DISTINCT_COUNTS_BY_ZONE = """
SELECT pu_zone_id, count(*), count(DISTINCT driver_id), count(DISTINCT do_zone_id)
FROM trips
GROUP BY ROLLUP (pu_zone_id)
"""

TRIPS_PER_KEY = """
SELECT 'driver_id', driver_id, count(*) FROM trips WHERE driver_id IS NOT NULL GROUP BY driver_id
UNION ALL
SELECT 'pu_zone_id', pu_zone_id, count(*) FROM trips GROUP BY pu_zone_id
"""

RAW_ZONE_SUMMARY = """
SELECT pulocationid, count(*) AS trips, avg(total_amount) AS avg_fare FROM trips_raw GROUP BY pulocationid
"""

TRIP_QUALITY_CHECKS = """
WITH counted(test, failures) AS (
    SELECT 'null_time', count(*) FROM trips_raw WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
    UNION ALL
    SELECT 'null_zone', count(*) FROM trips_raw WHERE pulocationid IS NULL OR dolocationid IS NULL
    UNION ALL
    SELECT 'unknown_zone', count(*) FROM trips_raw
    WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT locationid FROM zone_lookup)
       OR dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT locationid FROM zone_lookup)
    UNION ALL
    SELECT 'outside_month', count(*) FROM trips_raw WHERE date_trunc('month', tpep_pickup_datetime) <> '2024-01-01'
    UNION ALL
    SELECT 'fare_out_of_band', count(*) FROM trips_raw WHERE (total_amount BETWEEN 0 AND 500) IS NOT TRUE
    UNION ALL
    SELECT 'repeated_row', (SELECT count(*) FROM trips_raw) - count(*) FROM (SELECT DISTINCT * FROM trips_raw)
)
SELECT test, failures, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM counted
"""

REPEATED_RAW_TRIPS = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, count(*) AS copies,
       count(DISTINCT (passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount)) AS variants
FROM trips_raw
GROUP BY ALL
HAVING count(*) > 1
"""

ZONE_WEEK_STATS = """
SELECT count(*) AS trips, CAST(avg(total_amount) AS DOUBLE) AS avg_total
FROM trips
WHERE pu_zone_id = 132 AND pickup_ts >= TIMESTAMP '2024-01-08' AND pickup_ts < TIMESTAMP '2024-01-15'
"""

ZONE_TRIPS_ON_DAY = """
SELECT pu_zone_id, count(*) AS trips FROM trips WHERE date_trunc('day', pickup_ts) = '2024-01-08' GROUP BY pu_zone_id
"""

DAILY_DISTINCT_COUNTS = """
SELECT CAST(pickup_ts AS DATE) AS dt, count(*) AS trips, count(DISTINCT driver_id) AS drivers,
       count(DISTINCT (pu_zone_id, do_zone_id)) AS zone_pairs
FROM trips
GROUP BY dt
"""

DRIVER_TOTALS = """
SELECT driver_id, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_fare,
       count(DISTINCT pu_zone_id) AS zones, count(DISTINCT CAST(pickup_ts AS DATE)) AS active_days,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM trips
WHERE driver_id IS NOT NULL
GROUP BY driver_id
"""

LATEST_TRIP_PER_DRIVER = """
SELECT driver_id, trip_id, pickup_ts, pu_zone_id, total_amount
FROM trips
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY pickup_ts DESC, trip_id DESC) = 1
"""

PREDICATE_SELECTIVITY = """
WITH dated AS (SELECT *, CAST(pickup_ts AS DATE) AS dt FROM trips),
counted(filter_name, matching_rows) AS (
    SELECT 'payment_1', count(*) FROM dated WHERE payment_type = 1
    UNION ALL
    SELECT 'zone_132', count(*) FROM dated WHERE pu_zone_id = 132
    UNION ALL
    SELECT 'week', count(*) FROM dated WHERE dt BETWEEN '2024-01-08' AND '2024-01-14'
    UNION ALL
    SELECT 'zone_132_week', count(*) FROM dated WHERE pu_zone_id = 132 AND dt BETWEEN '2024-01-08' AND '2024-01-14'
    UNION ALL
    SELECT 'zone_132_day', count(*) FROM dated WHERE pu_zone_id = 132 AND dt = '2024-01-08'
),
totalled AS (SELECT *, (SELECT count(*) FROM trips) AS total_rows FROM counted)
SELECT *, matching_rows / nullif(total_rows, 0) AS selectivity FROM totalled
"""

HOT_DRIVERS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, driver_id NULLS LAST) AS INTEGER) AS place, driver_id,
       count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM trips
GROUP BY driver_id
QUALIFY place <= 5
"""

KEY_SKEW_REPORT = """
WITH counted(key_column, n) AS (
    SELECT 'driver_id', count(*) FROM trips GROUP BY driver_id
    UNION ALL SELECT 'pu_zone_id', count(*) FROM trips GROUP BY pu_zone_id
    UNION ALL SELECT 'do_zone_id', count(*) FROM trips GROUP BY do_zone_id
    UNION ALL SELECT 'payment_type', count(*) FROM trips GROUP BY payment_type
)
SELECT key_column, count(*) AS key_count, max(n) AS max_rows, median(n) AS median_rows,
       max(n) / median(n) AS skew_ratio, max(n) / sum(n) AS top_share
FROM counted
GROUP BY key_column
"""

FARES_BY_CITY = f"""
SELECT zones.city, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_fare, count(*) AS trips
FROM trips JOIN ({ZONE_CITIES}) AS zones ON locationid = pu_zone_id JOIN drivers USING (driver_id)
WHERE total_amount BETWEEN 0 AND 500
GROUP BY zones.city
"""

FARES_BY_LICENCE = f"""
SELECT licence_class, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_fare, count(*) AS trips
FROM trips JOIN ({ZONE_CITIES}) AS zones ON locationid = pu_zone_id JOIN drivers USING (driver_id)
WHERE total_amount BETWEEN 0 AND 500
GROUP BY licence_class
"""

HOT_AND_TAIL_FARES = """
WITH hot AS (
    SELECT driver_id FROM trips WHERE driver_id IS NOT NULL GROUP BY driver_id ORDER BY count(*) DESC, driver_id LIMIT 5
)
SELECT CASE WHEN hot.driver_id IS NULL THEN 'tail' ELSE 'hot' END AS key_group, licence_class,
       count(DISTINCT trips.driver_id) AS drivers, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_fare
FROM trips JOIN drivers ON drivers.driver_id = trips.driver_id LEFT JOIN hot ON hot.driver_id = trips.driver_id
GROUP BY key_group, licence_class
"""

TRIPS_WITH_DRIVERS = """
SELECT trip_id, driver_id, pickup_ts, total_amount, driver_name, licence_class, city AS driver_city
FROM trips JOIN drivers USING (driver_id)
"""

TRIPS_WITHOUT_DRIVER = """
SELECT trip_id, driver_id, total_amount,
       CASE WHEN driver_id IS NULL THEN 'null_driver'
            WHEN driver_id IN (SELECT driver_id FROM driver_changes) THEN 'pending'
            ELSE 'unknown' END AS reason
FROM trips ANTI JOIN drivers USING (driver_id)
"""

TRIP_EVENTS = f"""
SELECT tpep_pickup_datetime AS event_ts, city, total_amount AS fare
FROM trips_raw JOIN ({ZONE_CITIES}) AS zones ON locationid = pulocationid
WHERE total_amount BETWEEN 0 AND 500 AND tpep_pickup_datetime IS NOT NULL
"""

NUMBER_ALL_TRIP_EVENTS = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY event_ts, city, fare) AS event_no, * FROM ({TRIP_EVENTS}))
SELECT event_no, printf('trip-%06d', event_no) AS trip_id, event_ts, city, fare FROM numbered
"""
