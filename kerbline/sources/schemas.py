"""Schemas for all input tables. Timestamps are ``timestamp_ntz`` and interpreted as UTC."""

BILLING_RECORD = "struct<trip_id: bigint, pu_zone_id: bigint, fare: double, status: string, updated_at: timestamp_ntz>"

SCHEMAS = {
    # Raw monthly trip file, with no primary key or guaranteed constraints.
    "trips_raw": """
        vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count double, trip_distance double, pulocationid bigint, dolocationid bigint,
        payment_type bigint, fare_amount double, tip_amount double, total_amount double""",
    # Operational table, keyed by trip_id.
    "trips": """
        trip_id bigint, driver_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
        pu_zone_id bigint, do_zone_id bigint, passengers smallint, distance_mi decimal(8,2),
        fare_amount decimal(10,2), tip_amount decimal(10,2), total_amount decimal(10,2),
        payment_type smallint""",
    # CDC feed of billing records. lsn is the log sequence number in the source database.
    "trip_cdc": f"""
        lsn bigint, trip_id bigint, op string, before_row {BILLING_RECORD}, after_row {BILLING_RECORD},
        committed_at timestamp_ntz""",
    # Event log with one key:json line per record.
    "trip_log": "log_partition bigint, log_offset bigint, appended_at timestamp_ntz, line string",
    "trip_points": "point_id bigint, lon double, lat double",
    "zone_lookup": "locationid bigint, borough string, zone_name string, service_zone string",
    # Zone boundaries, one row per ring. Ring 0 is the polygon's exterior ring; the others are holes.
    "zone_rings": """
        ring_id bigint, zone_id bigint, srid int, polygon_no int, ring_no int,
        vertices array<struct<x: double, y: double>>""",
    "drivers": "driver_id bigint, driver_name string, city string, licence_class string, phone string",
    "driver_changes": """
        change_id bigint, driver_id bigint, city string, licence_class string, phone string,
        changed_at timestamp_ntz""",
    # Untyped lines from the flight data files, in file order.
    "airports": """
        line_no bigint, airport_name string, city string, country string, iata string, icao string,
        lat string, lon string""",
    "routes": """
        line_no bigint, airline string, src_iata string, dst_iata string, codeshare string, stops string,
        equipment string""",
    "airline_lines": "line_no bigint, line string",
}
