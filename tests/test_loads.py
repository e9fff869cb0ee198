from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbline.cdc.changes import read_changes
from kerbline.functions.time import Interval
from kerbline.loads import corrections, sql
from kerbline.loads.backfill import Backfill, hourly_backfill
from kerbline.loads.hourly import (
    HourlyPipeline,
    hourly_trip_load,
    overlapping_interval_load,
)
from kerbline.operators.checks import DataQualityError
from kerbline.plans.tasks import TaskLog
from kerbline.sources.literals import literal_rows
from kerbline.storage.buckets import BucketedTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_jobs,
    make_cdc_record,
    create_data_dir,
)

EIGHT, NINE, TEN = (Interval.hour(at(start)) for start in ("08:00", "09:00", "10:00"))


@pytest.fixture
def source(spark):
    def make_trips(*rows):
        typed_rows = [
            (trip_id, at(time), 1, Decimal(fare)) for trip_id, time, fare in rows
        ]
        return literal_rows(
            spark,
            typed_rows,
            "trip_id long, pickup_ts timestamp_ntz, pu_zone_id long, fare_amount decimal",
        )

    return make_trips


@pytest.fixture
def pipeline(spark, tmp_path):
    return HourlyPipeline(spark, str(tmp_path))


@parametrize_jobs(
    (hourly_trip_load, sql.HOURLY_TRIP_LOAD),
    (overlapping_interval_load, sql.OVERLAPPING_INTERVAL_LOAD),
    (hourly_backfill, sql.HOURLY_BACKFILL),
    (corrections.upsert_trip_corrections, sql.UPSERT_TRIP_CORRECTIONS),
    (corrections.insert_missing_trips, sql.INSERT_MISSING_TRIPS),
)
def test_loads_match_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_rerun_upserts_trips_and_preserves_original_loaded_at(pipeline, source):
    pipeline.run(source((1, "08:00", 10), (2, "09:00", 20)), EIGHT)
    (original,) = pipeline.merged.read().collect()
    pipeline.run(source((1, "08:00", 11), (3, "08:59:59.999999", 30)), EIGHT)
    updated, inserted = sorted(pipeline.merged.read().collect())
    assert (updated.fare_amount, updated.loaded_at) == (11, original.loaded_at)
    assert inserted.trip_id == 3 and inserted.loaded_at > original.loaded_at
    assert_rows_equal(pipeline.counts(), [(2, 3, 2, 2, 41)])


def test_trip_that_changes_date_partition_is_not_duplicated(pipeline, source):
    pipeline.load(source((1, "08:30", 10)), EIGHT)
    pipeline.load(
        source((1, "2024-01-16 08:30", 10)), Interval.hour(at("2024-01-16 08:00"))
    )
    assert_rows_equal(
        pipeline.merged.read().select("trip_id", "interval_start"),
        [(1, at("2024-01-16 08:00"))],
    )


def test_restaging_an_empty_hour_clears_only_that_hour(pipeline, source):
    pipeline.stage_all(source((1, "08:30", 10), (2, "09:00", 20), (3, "10:00", 30)))
    assert pipeline.stage(source((1, "08:30", 99)), NINE) == [at("09:00")]
    assert_rows_equal(
        pipeline.staged_hours(), [(at("08:00"), 1, 10), (at("10:00"), 1, 30)]
    )


def test_duplicate_trip_id_fails_data_quality_check(pipeline, source):
    with pytest.raises(DataQualityError):
        pipeline.run(source((1, "08:10", 10), (1, "08:20", 10)), EIGHT)


def test_rerun_with_shorter_interval_overwrites_staging_and_keeps_merged_trips(
    pipeline, source
):
    trips = source((1, "23:29:59", 10), (2, "23:30", 20), (3, "2024-01-16 00:15", 30))
    pipeline.run(trips, Interval(at("23:30"), at("2024-01-16 00:30")))
    pipeline.run(trips, Interval(at("23:30"), at("23:45")))
    assert_rows_equal(
        pipeline.staging.read().select("trip_id", "interval_start"), [(2, at("23:30"))]
    )
    assert_rows_equal(
        pipeline.merged.read().selectExpr("trip_id", "day(dt)"), [(2, 15), (3, 16)]
    )


def test_hourly_run_does_not_shuffle_earlier_date_partitions(spark, pipeline, source):
    previous_day_trips = spark.range(1, 100_000).selectExpr(
        "2 * id AS trip_id",
        "TIMESTAMP_NTZ '2024-01-14 08:00' AS pickup_ts",
        "1L AS pu_zone_id",
        "1 AS fare_amount",
    )
    pipeline.load(previous_day_trips, Interval.hour(at("2024-01-14 08:00")))
    with TaskLog(spark) as log, log.labelled("run"):
        pipeline.run(source((1, "08:10", 10), (999_999, "08:20", 10)), EIGHT)
    assert 0 < log.tasks().agg(F.sum("shuffle_bytes")).first()[0] < 10_000


def test_single_correction_rewrites_only_one_bucket(spark, tmp_path):
    exprs = (
        "CAST(NULL AS timestamp_ntz) AS pickup_ts",
        "9L AS pu_zone_id",
        "5.00 AS fare_amount",
        "1 AS loaded_run",
    )
    trips = spark.range(500).selectExpr("id AS trip_id", *exprs)
    target = BucketedTable(spark, f"{tmp_path}/target", trips.schema.toDDL(), "trip_id")
    target.load(trips)
    old_dirs = set(target.table.folders())
    data_dir = create_data_dir(tmp_path, trip_cdc=[make_cdc_record(1, 7, "u", 8.0)])
    corrections.apply_corrections(target, read_changes(spark, data_dir), run_no=2)
    assert len(old_dirs) > 1 == len(old_dirs - set(target.table.folders()))
    assert_rows_equal(target.read().groupBy("fare_amount").count(), [(5, 499), (8, 1)])


def test_interrupted_backfill_resumes_with_pending_hours(
    spark, pipeline, source, monkeypatch
):
    trips = source((1, "08:30", 10), (2, "09:30", 20), (3, "11:00", 30))
    interval = Interval(EIGHT.start, TEN.end)
    interrupted = Backfill(pipeline)
    original_record = interrupted.record

    def interrupt_at_nine(hours):
        if NINE.start in hours:
            raise InterruptedError
        original_record(hours)

    monkeypatch.setattr(interrupted, "record", interrupt_at_nine)
    with pytest.raises(InterruptedError):
        interrupted.run(trips, interval, hours_per_step=1)

    resumed = Backfill(HourlyPipeline(spark, pipeline.path))
    assert resumed.run(trips, interval) == [NINE.start, TEN.start]
    assert resumed.pending(interval) == []
    assert_rows_equal(
        resumed.merged_hours(interval),
        [(EIGHT.start, 1, 10), (NINE.start, 1, 20), (TEN.start, 0, None)],
    )


def test_corrections_keep_deleted_trips_and_set_overflowing_fares_to_null(
    spark, tmp_path
):
    trips = [
        {
            "trip_id": trip_id,
            "pickup_ts": at("08:00"),
            "pu_zone_id": 9,
            "fare_amount": 5,
        }
        for trip_id in (1, 2)
    ]
    feed = [
        make_cdc_record(1, 1, "u", 7.0),
        make_cdc_record(2, 1, "d"),
        make_cdc_record(3, 2, "u", 1e9),
        make_cdc_record(4, 3, "c", 2.675),
    ]
    data_dir = create_data_dir(
        tmp_path,
        trips=trips,
        trip_cdc=[*feed, feed[-1], make_cdc_record(5, 3, "u", 8.0)],
    )
    expected_after_upsert = [
        (1, at("08:00"), 9, 5, 1),
        (2, at("08:00"), 1, None, 1),
        (3, None, 1, 8, 2),
    ]
    assert_rows_equal(
        corrections.upsert_trip_corrections(spark, data_dir), expected_after_upsert
    )
    expected_after_insert = [
        (1, 9, 5, False),
        (2, 9, 5, False),
        (3, 1, Decimal("2.68"), True),
    ]
    assert_rows_equal(
        corrections.insert_missing_trips(spark, data_dir), expected_after_insert
    )
