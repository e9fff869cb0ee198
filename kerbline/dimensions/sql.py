"""What the dimension queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

DEDUPLICATED_RECORDS = """
SELECT driver_id, valid_from, city, licence_class, phone
FROM (
    SELECT driver_id, TIMESTAMP '2024-01-01' AS valid_from, city, licence_class, phone, NULL AS change_id FROM drivers
    UNION ALL
    SELECT driver_id, changed_at, city, licence_class, phone, change_id FROM driver_changes
    WHERE driver_id IS NOT NULL AND changed_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY driver_id, valid_from ORDER BY change_id DESC NULLS LAST) = 1
"""

DRIVER_VERSIONS = f"""
WITH opening AS (
    SELECT * FROM ({DEDUPLICATED_RECORDS})
    WINDOW history AS (PARTITION BY driver_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1
         OR city IS DISTINCT FROM lag(city) OVER history
         OR licence_class IS DISTINCT FROM lag(licence_class) OVER history
)
SELECT driver_id, valid_from, lead(valid_from) OVER history AS valid_to, city, licence_class, phone,
       lead(valid_from) OVER history IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY driver_id ORDER BY valid_from)
"""

DRIVER_DIMENSION_MERGE = f"""
SELECT * EXCLUDE (is_current), upper(md5(city || '|' || licence_class)) AS tracked_hash, is_current
FROM ({DRIVER_VERSIONS})
"""

DRIVER_DIMENSION_TYPE1_PHONE = f"""
WITH latest AS (SELECT driver_id, arg_max_null(phone, valid_from) AS phone FROM ({DEDUPLICATED_RECORDS}) GROUP BY driver_id)
SELECT driver_id, valid_from, valid_to, city, licence_class, latest.phone, is_current
FROM ({DRIVER_VERSIONS}) JOIN latest USING (driver_id)
"""

DIMENSION_VERSION_CHECK = f"""
SELECT driver_id, count(*) AS versions, min(valid_from) AS first_valid_from, max(valid_from) AS current_since,
       CAST(1 AS BIGINT) AS current_rows, CAST(0 AS BIGINT) AS breaks, 'PASS' AS result
FROM ({DRIVER_VERSIONS})
GROUP BY driver_id
"""

TRIPS_AS_OF_PICKUP = f"""
SELECT trip_id, driver_id, pickup_ts, total_amount, valid_from, city, licence_class
FROM trips JOIN ({DRIVER_VERSIONS}) USING (driver_id)
WHERE pickup_ts >= valid_from AND (is_current OR pickup_ts < valid_to)
"""

REVENUE_BY_CITY_BOTH_WAYS = f"""
SELECT method, city, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT 'historical (correct)' AS method, city, total_amount FROM ({TRIPS_AS_OF_PICKUP})
    UNION ALL
    SELECT 'naive current-row', city, total_amount
    FROM trips JOIN ({DRIVER_VERSIONS}) USING (driver_id) WHERE is_current
)
GROUP BY method, city
"""

REVENUE_MOVED_BETWEEN_CITIES = f"""
SELECT earned.city AS earned_city, latest.city AS reported_city, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM ({TRIPS_AS_OF_PICKUP}) AS earned JOIN ({DRIVER_VERSIONS}) AS latest USING (driver_id)
WHERE is_current AND earned.city IS DISTINCT FROM latest.city
GROUP BY ALL
"""

BOUNDARY_DOUBLE_COUNTS = f"""
SELECT trip_id, driver_id, pickup_ts, total_amount, arg_min_null(city, valid_from) AS old_city,
       arg_max_null(city, valid_from) AS new_city
FROM trips JOIN ({DRIVER_VERSIONS}) USING (driver_id)
WHERE pickup_ts >= valid_from AND (is_current OR pickup_ts <= valid_to)
GROUP BY ALL
HAVING count(*) > 1
"""

CLOSED_PERIOD_CHECK = f"""
WITH paired AS (
    SELECT * FROM trips JOIN ({DRIVER_VERSIONS}) USING (driver_id) WHERE pickup_ts < TIMESTAMP '2024-01-15'
),
matched(method, city, at_close, at_present) AS (
    SELECT 'historical', city, total_amount, total_amount FROM paired
    WHERE pickup_ts >= valid_from AND (is_current OR pickup_ts < valid_to)
    UNION ALL
    SELECT 'current', city, total_amount, NULL FROM paired
    WHERE valid_from < TIMESTAMP '2024-01-15' AND (is_current OR valid_to >= TIMESTAMP '2024-01-15')
    UNION ALL
    SELECT 'current', city, NULL, total_amount FROM paired WHERE is_current
)
SELECT method, city, CAST(coalesce(sum(at_close), 0) AS DECIMAL(20, 2)) AS revenue_at_close,
       CAST(coalesce(sum(at_present), 0) AS DECIMAL(20, 2)) AS revenue_now,
       CASE WHEN revenue_at_close = revenue_now THEN 'PASS' ELSE 'FAIL' END AS result
FROM matched
GROUP BY method, city
"""
