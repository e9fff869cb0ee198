"""What the lake queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

from kerbline.trips.sql import NORMALISE_TRIPS

WRITE_SORTED_LAKE = f"""
SELECT dt, count(*) AS row_count, min(pu_zone_id) AS min_zone, max(pu_zone_id) AS max_zone,
       sum(total_amount) AS total, CAST(0 AS BIGINT) AS out_of_order
FROM ({NORMALISE_TRIPS})
GROUP BY dt
"""

# File counts and sizes depend on the writer, so these two leave them out.
ROWS_PER_DATE_AND_PAYMENT = f"""
SELECT dt, payment_type, count(*) AS row_count, sum(total_amount) AS total FROM ({NORMALISE_TRIPS}) GROUP BY ALL
"""

ROWS_PER_LAYOUT = f"""
SELECT unnest(['trips_flat', 'trips_dt', 'trips_sorted', 'trips_zone']) AS layout, count(*) AS row_count,
       unnest([0, count(DISTINCT dt), count(DISTINCT dt), count(DISTINCT [pu_zone_id])]) AS folders,
       count(*) FILTER (asked) AS week_trips, avg(total_amount) FILTER (asked) AS week_avg_total
FROM (SELECT *, pu_zone_id = 132 AND dt BETWEEN '2024-01-08' AND '2024-01-14' AS asked FROM ({NORMALISE_TRIPS}))
"""

RAW_FILE_ANSWERS = """
SELECT 'all_count' AS question, count(*) AS trips, NULL AS avg_fare FROM trips_raw
UNION ALL SELECT 'zone_count', count(*), NULL FROM trips_raw WHERE pulocationid = 132
UNION ALL SELECT 'zone_fares', count(*), avg(total_amount) FROM trips_raw WHERE pulocationid = 132
"""
