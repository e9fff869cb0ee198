"""What the change feed queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

CHANGES = "SELECT DISTINCT * FROM trip_cdc WHERE op = 'd' OR op IN ('r', 'c', 'u') AND after_row IS NOT NULL"

# Going through text rounds the number as it is written, not as it is stored.
FARE_IN_CENTS = "TRY_CAST(CAST(fare AS VARCHAR) AS DECIMAL(10, 2))"

CDC_SILVER_MERGE = f"""
SELECT trip_id, after_row.pu_zone_id, after_row.fare, after_row.status, after_row.updated_at, lsn
FROM ({CHANGES})
QUALIFY lsn = max(lsn) OVER (PARTITION BY trip_id) AND op <> 'd'
"""

CDC_BRONZE_HISTORY = f"""
SELECT trip_id, lsn, op, committed_at,
       before_row.pu_zone_id AS before_pu_zone_id, before_row.fare AS before_fare, before_row.status AS before_status,
       after_row.pu_zone_id AS after_pu_zone_id, after_row.fare AS after_fare, after_row.status AS after_status,
       row_number() OVER trip AS version_no, lead(lsn) OVER trip AS next_lsn
FROM ({CHANGES})
WINDOW trip AS (PARTITION BY trip_id ORDER BY lsn)
"""

CDC_STATE_AS_OF = f"""
WITH changes AS ({CHANGES})
SELECT trip_id, after_row.pu_zone_id, after_row.fare, after_row.status, lsn,
       trip_id IN (SELECT trip_id FROM changes WHERE committed_at >= TIMESTAMP '2024-01-20') AS changed_later
FROM changes
WHERE committed_at < TIMESTAMP '2024-01-20'
QUALIFY lsn = max(lsn) OVER (PARTITION BY trip_id) AND op <> 'd'
"""

CURRENT_FARES_BY_CITY = f"""
SELECT borough AS city, status, count(*) AS trips, sum(fare) AS total_fare
FROM ({CDC_SILVER_MERGE}) JOIN zone_lookup ON locationid = pu_zone_id
WHERE borough NOT IN ('Unknown', 'N/A')
GROUP BY borough, status
"""

COPY_DIVERGENCE = f"""
WITH feed AS (SELECT trip_id, pu_zone_id AS feed_zone, {FARE_IN_CENTS} AS feed_fare FROM ({CDC_SILVER_MERGE}))
SELECT coalesce(trips.trip_id, feed.trip_id) AS trip_id,
       CASE WHEN feed.trip_id IS NULL THEN 'only_table' WHEN trips.trip_id IS NULL THEN 'only_feed'
            ELSE 'changed' END AS difference,
       pu_zone_id AS table_zone, fare_amount AS table_fare, feed_zone, feed_fare
FROM trips FULL JOIN feed ON feed.trip_id = trips.trip_id
WHERE trips.trip_id IS DISTINCT FROM feed.trip_id
   OR pu_zone_id IS DISTINCT FROM feed_zone
   OR fare_amount IS DISTINCT FROM feed_fare
"""

REPLICA_FRESHNESS = f"""
WITH figures AS (
    SELECT (SELECT count(*) FROM ({CDC_SILVER_MERGE})) AS primary_rows,
           (SELECT count(*) FROM ({CDC_STATE_AS_OF})) AS replica_rows,
           count(*) FILTER (committed_at >= TIMESTAMP '2024-01-20') AS changes_behind,
           max(committed_at) FILTER (committed_at < TIMESTAMP '2024-01-20') AS last_applied_at,
           max(committed_at) AS last_committed_at
    FROM ({CHANGES})
)
SELECT primary_rows, replica_rows, primary_rows - replica_rows AS rows_behind, changes_behind, last_applied_at,
       (epoch_us(last_committed_at) - epoch_us(last_applied_at)) // 1000000 AS lag_seconds
FROM figures
"""

SNAPSHOT_TIME_TRAVEL = f"""
WITH changes AS (SELECT *, CAST(committed_at AS DATE) AS day FROM ({CHANGES})),
snapshots AS (
    SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS snapshot_no, day AS snapshot_date
    FROM changes GROUP BY day
),
held AS (
    SELECT snapshot_no, trip_id, after_row.fare
    FROM snapshots JOIN changes ON day <= snapshot_date
    QUALIFY lsn = max(lsn) OVER (PARTITION BY snapshot_no, trip_id) AND op <> 'd'
),
compared AS (
    SELECT coalesce(this.snapshot_no, earlier.snapshot_no + 1) AS snapshot_no, this.trip_id, this.fare,
           earlier.trip_id AS earlier_id
    FROM held AS this
    FULL JOIN held AS earlier ON earlier.trip_id = this.trip_id AND earlier.snapshot_no + 1 = this.snapshot_no
)
SELECT snapshot_no, snapshot_date, count(trip_id) AS row_count, sum(fare) AS total_fare,
       count(trip_id) FILTER (earlier_id IS NULL) AS added, count(earlier_id) FILTER (trip_id IS NULL) AS removed,
       snapshot_no = max(snapshot_no) OVER () AS is_latest
FROM snapshots LEFT JOIN compared USING (snapshot_no)
GROUP BY snapshot_no, snapshot_date
"""

EXPIRE_SNAPSHOTS = f"""
SELECT snapshot_date, retained, CASE WHEN retained THEN row_count END AS row_count,
       CASE WHEN retained THEN total_fare END AS total_fare
FROM (SELECT *, snapshot_date >= max(snapshot_date) OVER () - 7 AS retained FROM ({SNAPSHOT_TIME_TRAVEL}))
"""

CDC_FEED_GAPS = f"""
WITH linked AS (
    SELECT *, lag(lsn) OVER trip AS previous_lsn, (lag(op) OVER trip <> 'd') IS TRUE AS existed,
           lag(after_row) OVER trip AS previous_row
    FROM ({CHANGES})
    WINDOW trip AS (PARTITION BY trip_id ORDER BY lsn)
)
SELECT trip_id, lsn, op, previous_lsn,
       CASE WHEN NOT existed AND op IN ('u', 'd') THEN 'missing_insert'
            WHEN existed AND op = 'c' THEN 'missing_delete'
            WHEN existed AND before_row IS NOT NULL AND before_row IS DISTINCT FROM previous_row
            THEN 'missing_update' END AS gap
FROM linked
WHERE gap IS NOT NULL
"""
