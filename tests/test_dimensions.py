import pytest

from kerbline.dimensions import drivers, revenue, sql, type2
from kerbline.dimensions.drivers import INITIAL_VALID_FROM, DriverDimension
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table, stream_with_schema
from kerbline.sources.schemas import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_jobs,
    create_data_dir,
    write_stream_file,
)

# The drivers and their phone numbers are fictional.
DRIVERS = [
    (1, "Ada", "North", "hack", "555-0101"),
    (2, "Bo", None, "livery", "555-0102"),
]

parametrize_dimension_jobs = parametrize_jobs(
    (drivers.driver_dimension_merge, sql.DRIVER_DIMENSION_MERGE),
    (drivers.driver_dimension_type1_phone, sql.DRIVER_DIMENSION_TYPE1_PHONE),
    (drivers.dimension_version_check, sql.DIMENSION_VERSION_CHECK),
    (revenue.trips_as_valid, sql.TRIPS_AS_OF_PICKUP),
    (revenue.revenue_by_city_both_ways, sql.REVENUE_BY_CITY_BOTH_WAYS),
    (revenue.revenue_moved_between_cities, sql.REVENUE_MOVED_BETWEEN_CITIES),
    (revenue.boundary_double_counts, sql.BOUNDARY_DOUBLE_COUNTS),
    (revenue.closed_period_check, sql.CLOSED_PERIOD_CHECK),
)


@parametrize_dimension_jobs
def test_jobs_match_sql(spark, data_dir, either_size, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_city_change_reattributes_past_revenue_only_in_current_row_join(
    spark, tmp_path
):
    pickups = [
        (1, "2023-12-31 00:00", 1),
        (1, "07:59:59", 10),
        (1, "08:00", 100),
        (2, "08:00", 5),
        (None, "08:00", 7),
    ]
    trips = [
        {
            "trip_id": trip_id,
            "driver_id": driver_id,
            "pickup_ts": at(time),
            "total_amount": amount,
        }
        for trip_id, (driver_id, time, amount) in enumerate(pickups)
    ]
    changes = [
        (1, 1, "South", "hack", "555-0101", at("08:00")),
        (2, 2, None, "livery", "555-0199", at("08:00")),
    ]
    data_dir = create_data_dir(
        tmp_path, drivers=DRIVERS, driver_changes=changes, trips=trips
    )
    assert_rows_equal(
        revenue.revenue_by_city_both_ways(spark, data_dir),
        [
            ("historical (correct)", "North", 1, 10),
            ("historical (correct)", "South", 1, 100),
            ("historical (correct)", None, 1, 5),
            ("naive current-row", "South", 3, 111),
            ("naive current-row", None, 1, 5),
        ],
    )
    assert_rows_equal(
        revenue.revenue_moved_between_cities(spark, data_dir),
        [("North", "South", 1, 10)],
    )
    assert_rows_equal(
        revenue.boundary_double_counts(spark, data_dir),
        [(2, 1, at("08:00"), 100, "North", "South")],
    )


def test_late_arriving_records_correct_history_across_restarts(spark, tmp_path):
    path = f"{tmp_path}/dimension"
    input_dir = tmp_path / "inbox"
    DriverDimension(spark, path).open(
        read_table(
            spark, create_data_dir(tmp_path / "data", drivers=DRIVERS), "drivers"
        )
    )

    def apply_change(*record) -> list[tuple]:
        write_stream_file(
            input_dir,
            "driver_changes",
            [record, (99, None, "Nowhere", None, None, at("08:00"))],
        )
        dimension = DriverDimension(spark, path)
        dimension.follow(
            stream_with_schema(spark, str(input_dir), SCHEMAS["driver_changes"])
        )
        *versions, unchanged_driver = sorted(dimension.read().collect())
        assert unchanged_driver == (2, INITIAL_VALID_FROM, None, *DRIVERS[1][2:], True)
        return [(version.city, version.valid_to) for version in versions]

    assert apply_change(1, 1, "North", "hack", "555-0111", at("10:00")) == [
        ("North", None)
    ]
    # A late-arriving city change at 09:00 turns the 10:00 record into a change back to North.
    split_history = [("North", at("09:00")), (None, at("10:00")), ("North", None)]
    assert apply_change(2, 1, None, "hack", "555-0101", at("09:00")) == split_history
    assert apply_change(2, 1, None, "hack", "555-0101", at("09:00")) == split_history
    # A newer record with the same effective timestamp supersedes the city change.
    assert apply_change(3, 1, "North", "hack", "555-0101", at("09:00")) == [
        ("North", None)
    ]


def test_single_change_rewrites_only_one_bucket(spark, data_dir, tmp_path):
    dimension = DriverDimension(spark, str(tmp_path))
    dimension.open(read_table(spark, data_dir, "drivers"))
    old_dirs = set(dimension.table.folders())
    old_count = dimension.read().count()
    dimension.merge(
        literal_rows(
            spark,
            [(1, 0, "Elsewhere", "hack", None, at("08:00"))],
            SCHEMAS["driver_changes"],
        )
    )
    assert (
        len(old_dirs) > 1 == len(old_dirs - set(dimension.table.folders()))
        and dimension.read().count() == old_count + 1
    )


@pytest.mark.parametrize(
    ("first_ends", "first_is_current", "outcome"),
    [
        ("09:00", False, (1, 0, "PASS")),
        ("08:30", False, (1, 1, "FAIL")),
        ("09:30", False, (1, 1, "FAIL")),
        ("09:00", True, (2, 0, "FAIL")),
    ],
    ids=["sound", "gap", "overlap", "two_current"],
)
def test_check_versions_detects_gaps_overlaps_and_multiple_current_rows(
    spark, first_ends, first_is_current, outcome
):
    versions = [
        (1, at("08:00"), at(first_ends), first_is_current),
        (1, at("09:00"), None, True),
    ]
    schema = (
        "id int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    )
    report = type2.check_versions(literal_rows(spark, versions, schema), "id")
    assert_rows_equal(report.select("current_rows", "breaks", "result"), [outcome])
