import json
import math
from collections import Counter
from decimal import Decimal

import pytest

from kerbline.plans.executed import plan_summary, scan_summary
from kerbline.plans.stragglers import straggler_report
from kerbline.plans.tasks import TaskLog
from kerbline.session import settings
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.trips import activity, events, fares, profiles, quality, raw, sql
from kerbline.trips.join_plans import join_plan_report, stage_straggler_report
from kerbline.trips.load import load_trips, load_trips_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_jobs,
    create_data_dir,
    get_physical_plan,
    query_duckdb,
)

RAW_TRIP = {
    "tpep_pickup_datetime": at("08:00:01"),
    "tpep_dropoff_datetime": at("08:20"),
    "pulocationid": 1,
    "dolocationid": 2,
    "total_amount": 10.0,
}
ZONES = [
    (1, "Queens", "Airport", "Airports"),
    (2, "Bronx", "Park", None),
    (3, "N/A", "Away", None),
    (4, None, "", ""),
]


@parametrize_jobs(
    (raw.normalise_trips, sql.NORMALISE_TRIPS),
    (raw.raw_zone_summary, sql.RAW_ZONE_SUMMARY),
    (quality.trip_quality_checks, sql.TRIP_QUALITY_CHECKS),
    (quality.repeated_raw_trips, sql.REPEATED_RAW_TRIPS),
    (events.number_all_trip_events, sql.NUMBER_ALL_TRIP_EVENTS),
    (activity.zone_week_stats, sql.ZONE_WEEK_STATS),
    (activity.zone_trips_on_day, sql.ZONE_TRIPS_ON_DAY),
    (activity.daily_distinct_counts, sql.DAILY_DISTINCT_COUNTS),
    (activity.driver_totals, sql.DRIVER_TOTALS),
    (activity.latest_trip_per_driver, sql.LATEST_TRIP_PER_DRIVER),
    (profiles.predicate_selectivity, sql.PREDICATE_SELECTIVITY),
    (profiles.hot_drivers, sql.HOT_DRIVERS),
    (profiles.key_skew_report, sql.KEY_SKEW_REPORT),
)
def test_reports_match_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


@parametrize_jobs(
    (fares.fares_by_city, sql.FARES_BY_CITY),
    (fares.fares_by_licence, sql.FARES_BY_LICENCE),
    (fares.hot_and_tail_fares, sql.HOT_AND_TAIL_FARES),
    (fares.trips_with_drivers, sql.TRIPS_WITH_DRIVERS),
    (fares.trips_without_driver, sql.TRIPS_WITHOUT_DRIVER),
)
def test_joins_match_sql(spark, data_dir, either_size, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_loaded_table_matches_sql_and_has_unique_ids(spark, data_dir):
    loaded_df = load_trips_table(spark, data_dir)
    assert_matches_sql(loaded_df.drop("trip_id"), data_dir, sql.LOADED_TRIPS)
    ids = [row.trip_id for row in loaded_df.select("trip_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_duplicate_detection_uses_one_shuffle(spark, data_dir):
    duplicates_df = quality.repeated_raw_trips(spark, data_dir)
    assert duplicates_df.collect() and plan_summary(duplicates_df).shuffles == 1


def test_duplicate_detection_is_null_safe_and_normalises_nan_and_signed_zero(
    spark, tmp_path, either_size
):
    tips = [None, None, math.nan, -math.nan, 0.0, -0.0, 1.0]
    rows = [RAW_TRIP | {"tip_amount": tip} for tip in tips] + [{}, {}, {"vendorid": 1}]
    rows += [
        {"vendorid": 2, "tip_amount": tip, "total_amount": total}
        for tip in (0.0, -0.0)
        for total in (1.0, 2.0)
    ]
    rows += [{"vendorid": 3, "fare_amount": 1.0}, {"vendorid": 3, "tip_amount": 1.0}]
    rows += [{"vendorid": 4, "tip_amount": tip} for tip in tips * 30]
    duplicates_df = quality.repeated_raw_trips(
        spark, create_data_dir(tmp_path, trips_raw=rows)
    )
    vendor_counts = [(None, 2, 1), (2, 4, 2), (3, 2, 2), (4, 210, 4)]
    expected = [
        (vendor, None, None, None, None, copies, variants)
        for vendor, copies, variants in vendor_counts
    ]
    assert_rows_equal(
        duplicates_df, [*expected, (None, at("08:00:01"), at("08:20"), 1, 2, 7, 4)]
    )
    assert duplicates_df.dtypes[-2:] == [("copies", "bigint"), ("variants", "bigint")]
    assert_rows_equal(
        quality.repeated_raw_trips(spark, create_data_dir(tmp_path / "empty")), []
    )


def test_duplicate_detection_distributes_hot_key_variants_across_tasks(
    spark, tmp_path, as_if_large
):
    rows = [
        {"vendorid": i if i % 2 else None, "fare_amount": float(i)} for i in range(4000)
    ]
    input_dir = create_data_dir(tmp_path, trips_raw=rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        with TaskLog(spark) as log, log.labelled("repeats"):
            assert_rows_equal(
                quality.repeated_raw_trips(spark, input_dir),
                [(None, None, None, None, None, 2000, 2000)],
            )
    assert (
        max(task.rows for task in log.tasks().where("bytes_read = 0").collect()) < 1000
    )


def test_every_raw_row_is_loaded_skipped_or_rejected(spark, tmp_path):
    edge_cases = [
        {"passenger_count": 32767.9, "fare_amount": 2.675, "trip_distance": 999999.994},
        {"pulocationid": None, "tpep_pickup_datetime": None},
        {"tpep_dropoff_datetime": None},
        {"passenger_count": 32768.0},
        {"trip_distance": 999999.995},
        {"tip_amount": math.nan},
    ]
    input_dir = create_data_dir(
        tmp_path, trips_raw=[RAW_TRIP | case for case in edge_cases], zone_lookup=ZONES
    )
    result = load_trips(
        spark,
        f"{input_dir}/trips_raw.parquet",
        f"{input_dir}/zone_lookup.parquet",
        f"{tmp_path}/out",
    )
    assert (result.loaded, result.skipped, result.rejected, result.zone_count) == (
        1,
        1,
        4,
        4,
    )
    typed_df = result.trips.read().select(
        "passengers", "fare_amount", "distance_mi", "tip_amount"
    )
    assert_rows_equal(typed_df, [(32767, Decimal("2.68"), Decimal("999999.99"), None)])
    invalid_columns = {row.reason.split()[0] for row in result.rejects.read().collect()}
    assert invalid_columns == {"dropoff_ts", "passengers", "distance_mi", "tip_amount"}


def test_reload_overwrites_trips_up_to_limit_and_preserves_existing_zones(
    spark, tmp_path
):
    base_dir = create_data_dir(
        tmp_path,
        trips_raw=[{}, RAW_TRIP, {}, RAW_TRIP, RAW_TRIP],
        zone_lookup=ZONES[:1],
    )
    zones_csv = tmp_path / "zones.csv"
    zones_csv.write_text(
        '"LocationID","Borough","Zone","service_zone"\n1,"Renamed","x","y"\n5,"Kings","A, ""B""","z"\n'
    )
    assert (
        load_trips(
            spark,
            f"{base_dir}/trips_raw.parquet",
            f"{base_dir}/zone_lookup.parquet",
            f"{base_dir}/out",
        ).loaded
        == 3
    )
    result = load_trips(
        spark,
        f"{base_dir}/trips_raw.parquet",
        str(zones_csv),
        f"{base_dir}/out",
        limit=2,
    )
    assert result.trips.read().count() == 2
    assert_rows_equal(result.zones.read(), [ZONES[0], (5, "Kings", 'A, "B"', "z")])


def test_enrichment_assigns_unique_ids_and_drivers_by_zone_and_minute(spark, data_dir):
    enriched_df = raw.enrich_raw_trips(spark, data_dir)
    assert_matches_sql(
        enriched_df.drop("trip_id", "driver_id"), data_dir, sql.ENRICHED_TRIPS
    )
    rows = enriched_df.collect()
    assert len({row.trip_id for row in rows}) == len(rows)
    assignments = {
        (row.zone_id, row.pickup_ts and row.pickup_ts.minute, row.driver_id)
        for row in rows
    }
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    assert {row.driver_id // 1000 for row in rows} == set(range(8))


def test_exported_lines_match_events_in_id_order(spark, tmp_path):
    edge_cases = [
        {"total_amount": 2.675, "tpep_pickup_datetime": at("08:59:59.9")},
        {"total_amount": 500.0},
        {"total_amount": 500.0},
        {"total_amount": 500.001},
        {"pulocationid": 2},
        {"pulocationid": 3},
        {"pulocationid": 4},
        {"tpep_pickup_datetime": at("09:00")},
    ]
    base_dir = create_data_dir(
        tmp_path, trips_raw=[RAW_TRIP | case for case in edge_cases], zone_lookup=ZONES
    )
    for _ in range(2):
        exported = sorted(
            events.export_trip_events(
                spark, base_dir, out=f"{base_dir}/events"
            ).collect()
        )
    assert [row[:4] for row in exported] == [
        ("trip-000001", "Bronx", 10.0, "2024-01-15 08:00:01"),
        ("trip-000002", "Queens", 500.0, "2024-01-15 08:00:01"),
        ("trip-000003", "Queens", 500.0, "2024-01-15 08:00:01"),
        ("trip-000004", "Queens", 2.68, "2024-01-15 08:59:59"),
    ]
    lines = [
        line
        for file in sorted(tmp_path.glob("events/part-*"))
        for line in file.read_text().splitlines()
    ]
    for row, line in zip(exported, lines, strict=True):
        key, _, payload = line.partition(":")
        assert (
            key == row.trip_id and json.loads(payload) | {"line": line} == row.asDict()
        )


def test_long_event_ids_are_not_truncated(spark):
    assert (
        spark.range(1234567, 1234568).select(events.format_event_id("id")).first()[0]
        == "trip-1234567"
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        zone: counts
        for zone, *counts in query_duckdb(data_dir, sql.DISTINCT_COUNTS_BY_ZONE)
    }
    estimated = {
        zone: counts
        for zone, *counts in activity.approx_distinct_by_zone(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for zone, (trip_count, *estimates) in estimated.items():
        assert trip_count == exact[zone][0] and estimates == pytest.approx(
            exact[zone][1:], rel=0.05, abs=2
        )


def test_approx_hot_keys_includes_all_hot_keys_and_excludes_infrequent_keys(
    spark, data_dir
):
    exact = Counter(
        {
            (column, value): count
            for column, value, count in query_duckdb(data_dir, sql.TRIPS_PER_KEY)
        }
    )
    ((total,),) = query_duckdb(data_dir, "SELECT count(*) FROM trips")
    approx = {
        (column, value): count
        for column, value, count in profiles.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= approx.keys()
    assert all(
        exact[key] >= 0.005 * total and abs(count - exact[key]) <= 0.005 * total
        for key, count in approx.items()
    )


def test_join_configs_return_same_result_with_expected_plans(spark, data_dir, tmp_path):
    # Spark can split a skewed partition only at map task boundaries, so write the trips as multiple files.
    for table_name in ("trips", "drivers", "zone_lookup"):
        read_table(spark, data_dir, table_name).repartition(8).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    original_conf = spark.conf.getAll
    report = {
        row.setup: row for row in join_plan_report(spark, str(tmp_path)).collect()
    }
    totals = {(row.trips, row.total_fare) for row in report.values()}
    assert totals == set(
        query_duckdb(
            data_dir, f"SELECT sum(trips), sum(total_fare) FROM ({sql.FARES_BY_CITY})"
        )
    )
    assert (report["static"].sort_merge_joins, report["static"].adaptive_reads) == (
        1,
        [],
    )
    assert report["adaptive"].adaptive_reads == ["coalesced"]
    assert report["adaptive_broadcast_allowed"].sort_merge_joins == 0
    assert (
        report["hot_keys_salted"].max_to_mean
        < report["static"].max_to_mean
        < report["static"].max_to_median
    )
    switched = report["adaptive_runtime_switch"]
    skew_split = report["adaptive_skew_split"]
    assert (
        switched.planned_sort_merge_joins,
        switched.sort_merge_joins,
        switched.broadcast_joins,
    ) == (1, 0, 2)
    assert (
        "skewed" in " ".join(skew_split.adaptive_reads)
        and skew_split.max_task_rows < report["static"].max_task_rows
    )
    assert spark.conf.getAll == original_conf


def test_stage_with_hot_driver_is_diagnosed_as_skew(spark, data_dir):
    *scan_stages, join_stage = sorted(stage_straggler_report(spark, data_dir).collect())
    ((hot_trips,),) = query_duckdb(
        data_dir, "SELECT count(*) FROM trips WHERE driver_id = 0"
    )
    assert (
        len(scan_stages) == 2
        and (join_stage.tasks, join_stage.diagnosis) == (8, "skew")
        and join_stage.max_rows > hot_trips
    )


def test_straggler_without_skew_is_attributed_to_its_executor(spark):
    tasks = [
        (stage, f"host/{task}", 100, 900, 9.0 if task == stage else 1.0)
        for stage in (1, 7)
        for task in range(5)
    ]
    df = literal_rows(
        spark,
        tasks,
        "stage_id int, executor string, rows long, shuffle_bytes long, seconds double",
    )
    slow_stage, balanced_stage = sorted(straggler_report(df).collect())
    assert (
        slow_stage.diagnosis,
        slow_stage.slowest_executor,
        slow_stage.seconds_ratio,
    ) == ("slow_task", "host/1", 9)
    assert balanced_stage.diagnosis == "even"


def test_zone_week_stats_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(activity.zone_week_stats(spark, data_dir))
    assert "EqualTo(pu_zone_id,132)" in plan and "GreaterThanOrEqual(pickup_ts" in plan
    assert (
        "ReadSchema: struct<pickup_ts:timestamp_ntz,pu_zone_id:bigint,total_amount:decimal(10,2)>"
        in plan
    )


def test_zone_trips_on_day_prunes_date_partitions(spark, data_dir, tmp_path):
    trips_df = read_table(spark, data_dir, "trips").selectExpr(
        "*", "date(pickup_ts) AS dt"
    )
    trips_df.write.partitionBy("dt").parquet(f"{tmp_path}/trips.parquet")
    report_df = activity.zone_trips_on_day(spark, str(tmp_path))
    assert_matches_sql(report_df, data_dir, sql.ZONE_TRIPS_ON_DAY)
    assert scan_summary(report_df).folders == 1


def test_fares_by_city_shuffles_only_for_aggregation(spark, data_dir):
    report_df = fares.fares_by_city(spark, data_dir)
    report_df.collect()
    assert (
        plan_summary(report_df).broadcast_joins,
        plan_summary(report_df).shuffles,
    ) == (2, 1)
