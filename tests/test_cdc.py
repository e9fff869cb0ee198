import json
import math
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.cdc import audits, bronze, changes, polling, snapshots, sql
from kerbline.cdc.silver import SilverTrips, cdc_silver_merge
from kerbline.cdc.topic import TopicSink, to_topic_records
from kerbline.operators.checks import DataQualityError
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.streaming.topics import Topic
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_jobs,
    make_cdc_record,
    create_data_dir,
    write_stream_file,
    query_duckdb,
)

# Each trip covers a different CDC edge case.
EDGE_CASE_FEED = [
    make_cdc_record(1, 1, "r", 10.0, day=1),
    make_cdc_record(5, 1, "u", 11.0, day=3, was=10.0),
    make_cdc_record(5, 1, "u", 11.0, day=3, was=10.0),  # Duplicate delivery
    make_cdc_record(1, 2, "r", 20.0, day=1),
    make_cdc_record(6, 2, "d", day=3),
    make_cdc_record(9, 2, "c", 21.0, day=12),  # Reinserted after a delete
    make_cdc_record(8, 3, "d", day=5),
    make_cdc_record(
        7, 3, "u", 30.0, day=12
    ),  # Lower LSN than the delete, but committed later
    make_cdc_record(2, 4, "u", 40.0, day=5),  # Update with no prior insert
    make_cdc_record(3, 4, "u", None, day=12),  # Update with no after image
    make_cdc_record(4, 5, "t", 50.0, day=12),  # Unknown operation
]


@pytest.fixture
def awkward(tmp_path):
    return create_data_dir(tmp_path / "data", trip_cdc=EDGE_CASE_FEED)


@parametrize_jobs(
    (cdc_silver_merge, sql.CDC_SILVER_MERGE),
    (changes.cdc_state_as_of, sql.CDC_STATE_AS_OF),
    (changes.current_fares_by_city, sql.CURRENT_FARES_BY_CITY),
    (audits.copy_divergence, sql.COPY_DIVERGENCE),
    (audits.replica_freshness, sql.REPLICA_FRESHNESS),
    (snapshots.snapshot_time_travel, sql.SNAPSHOT_TIME_TRAVEL),
    (snapshots.expire_snapshots, sql.EXPIRE_SNAPSHOTS),
)
def test_jobs_match_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


@parametrize_jobs(
    (bronze.cdc_bronze_history, sql.CDC_BRONZE_HISTORY),
    (audits.cdc_feed_gaps, sql.CDC_FEED_GAPS),
)
def test_history_jobs_match_sql(spark, data_dir, either_size, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_silver_merge_selects_latest_record_by_lsn_only(spark, awkward):
    trips = cdc_silver_merge(spark, awkward).select("trip_id", "fare", "lsn")
    assert_rows_equal(trips, [(1, 11.0, 5), (2, 21.0, 9), (4, 40.0, 2)])


def test_late_and_replayed_batches_do_not_revert_updates_or_deletes(spark, tmp_path):
    newer = [make_cdc_record(5, 1, "u", 11.0), make_cdc_record(6, 2, "d")]
    older = [make_cdc_record(1, 1, "c", 10.0), make_cdc_record(2, 2, "c", 20.0)]
    for batch in (newer, older, newer + older):
        write_stream_file(tmp_path / "inbox", "trip_cdc", batch)
        feed = changes.stream_changes(spark, f"{tmp_path}/inbox")
        silver = SilverTrips(spark, f"{tmp_path}/silver")
        silver.follow(feed)
        bronze_table = bronze.ingest_changes(feed, f"{tmp_path}/bronze")
        assert_rows_equal(
            silver.read().select("trip_id", "fare", "is_deleted"),
            [(1, 11.0, False), (2, None, True)],
        )
    assert_rows_equal(bronze_table.read().select("lsn"), zip([1, 2, 5, 6]))


def test_detects_orphaned_trips_in_replica_that_ignores_deletes(
    spark, awkward, tmp_path
):
    feed = changes.read_changes(spark, awkward)
    replica = SilverTrips(spark, f"{tmp_path}/silver")
    replica.merge(feed.where("op != 'd'"))
    with pytest.raises(DataQualityError, match="no deleted trip remains"):
        replica.check(feed)
    report = audits.count_orphaned_trips(
        {"sound": changes.get_current_state(feed), "careless": replica.current()}, feed
    )
    assert_rows_equal(
        report.drop("test"), [("sound", 3, 0, "PASS"), ("careless", 4, 1, "FAIL")]
    )


def test_missing_changes_are_reported_as_gaps(spark, tmp_path):
    feed = [
        make_cdc_record(1, 1, "c", 1.0),
        make_cdc_record(3, 1, "u", 3.0, was=2.0),
        make_cdc_record(5, 1, "c", 5.0),
        make_cdc_record(6, 2, "d"),
    ]
    gaps = audits.cdc_feed_gaps(
        spark,
        create_data_dir(
            tmp_path, trip_cdc=[*feed, make_cdc_record(7, 1, "d", was=5.0)]
        ),
    )
    assert_rows_equal(
        gaps.select("lsn", "gap"),
        [(3, "missing_update"), (5, "missing_delete"), (6, "missing_insert")],
    )


def test_replica_lag_seconds_is_null_when_no_changes_applied(spark, awkward):
    assert_rows_equal(
        audits.replica_freshness(spark, awkward, at("2024-01-01 00:00")),
        [(3, 0, 3, 8, None, None)],
    )


def test_daily_snapshots_reflect_state_as_of_each_day(spark, awkward):
    assert_rows_equal(
        snapshots.snapshot_time_travel(spark, awkward),
        [
            (1, date(2024, 1, 1), 2, 30.0, 2, 0, False),
            (2, date(2024, 1, 3), 1, 11.0, 0, 1, False),
            (3, date(2024, 1, 5), 2, 51.0, 1, 0, False),
            (4, date(2024, 1, 12), 3, 72.0, 1, 0, True),
        ],
    )


def test_incremental_loads_reach_same_final_state_as_full_load(spark, tmp_path):
    early = [
        make_cdc_record(1, 1, "c", 10.0, day=1),
        make_cdc_record(2, 2, "c", 20.0, day=2),
    ]
    late = [
        make_cdc_record(3, 1, "d", day=1),
        make_cdc_record(4, 3, "c", 30.0, day=2),
        make_cdc_record(5, 4, "c", 40.0, day=3),
    ]
    for feed in (early, early + late, early + late):
        report = snapshots.snapshot_time_travel(
            spark, create_data_dir(tmp_path, trip_cdc=feed), out=f"{tmp_path}/daily"
        )
    fare_totals = report.selectExpr("snapshot_no", "day(snapshot_date)", "total_fare")
    assert_rows_equal(
        fare_totals, [(1, 1, 10.0), (2, 2, 30.0), (3, 2, 50.0), (4, 3, 90.0)]
    )


def test_parses_json_envelopes_into_cdc_records(spark, tmp_path):
    row = {
        "trip_id": 7,
        "pu_zone_id": 3,
        "fare": 22.0,
        "status": "paid",
        "updated_at": "2024-01-15T08:00:00.250000Z",
    }
    envelopes = [
        {
            "op": "u",
            "before": row,
            "after": row | {"fare": 44.1},
            "source": {"lsn": 5, "ts_ms": 1705305600000},
        },
        {
            "op": "d",
            "before": row,
            "after": None,
            "source": {"lsn": 6, "ts_ms": 1705305601000, "table": "trips"},
        },
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "0.json").write_text(
        "\n".join([*map(json.dumps, envelopes), "null", '{"op": "d"}'])
    )
    bronze_df = bronze.ingest_changes(
        changes.stream_envelopes(spark, f"{tmp_path}/inbox"), f"{tmp_path}/bronze"
    ).read()
    assert_rows_equal(
        bronze_df.select(
            "lsn", "trip_id", "before_row.updated_at", "after_row.fare", "committed_at"
        ),
        [
            (5, 7, at("08:00:00.25"), 44.1, at("08:00:00")),
            (6, 7, at("08:00:00.25"), None, at("08:00:01")),
        ],
    )


def test_topic_sink_writes_each_record_exactly_once_to_bronze_or_rejected(
    spark, tmp_path, monkeypatch
):
    row = {"trip_id": 2**62, "pu_zone_id": None, "fare": math.inf, "status": ' é"🙂 '}
    row["updated_at"] = at("08:00:00.000001")
    record = {
        "lsn": 2**53 + 1,
        "trip_id": 2**62,
        "op": "c",
        "after_row": row,
        "committed_at": at("08:00:00.999999"),
    }
    feed = read_table(spark, create_data_dir(tmp_path, trip_cdc=[record]), "trip_cdc")
    # Deliberately malformed values, mapped to their expected rejection reasons.
    malformed = {
        None: "bad_json",
        '{"op": "d"': "bad_json",
        "null": "bad_op",
        '{"op": "U"}': "bad_op",
    }
    malformed['{"op": "u"}'] = "no_after"
    topic = Topic(f"{tmp_path}/topic")
    failing_sink = TopicSink(spark, f"{tmp_path}/landed")
    topic.append(to_topic_records(feed))
    topic.append(
        literal_rows(
            spark,
            [('{"trip_id": 7}', value) for value in malformed],
            "key string, value string",
        )
    )
    monkeypatch.setattr(failing_sink.rejected, "commit", None)
    with pytest.raises(StreamingQueryException):
        failing_sink.follow(topic.stream(spark))

    restarted_sink = TopicSink(spark, f"{tmp_path}/landed")
    restarted_sink.follow(topic.stream(spark))
    assert restarted_sink.bronze.read().drop("record_value").collect() == feed.collect()
    assert_rows_equal(
        restarted_sink.rejected.read()
        .where("trip_id = 7")
        .select("record_value", "problem"),
        malformed.items(),
    )


def simulate_daily_polling(data_dir: str) -> list[tuple]:
    feed = query_duckdb(
        data_dir,
        f"SELECT committed_at::DATE, trip_id, op, after_row FROM ({sql.CHANGES}) ORDER BY lsn",
    )
    replica, source, high_water_mark = {}, {}, None
    for poll_date in sorted({day for day, *_ in feed}):
        latest_rows = {
            trip: op != "d" and tuple(row.values())[1:]
            for day, trip, op, row in feed
            if day <= poll_date
        }
        source = {trip: row for trip, row in latest_rows.items() if row}
        fetched = {
            trip: row
            for trip, row in source.items()
            if high_water_mark is None or row[-1] and row[-1] > high_water_mark
        }
        replica, high_water_mark = replica | fetched, max(
            (row[-1] for row in fetched.values() if row[-1]), default=high_water_mark
        )
    statuses = {
        trip: "current" if replica[trip] == source[trip] else "stale"
        for trip in replica.keys() & source.keys()
    }
    statuses = (
        dict.fromkeys(replica, "orphaned") | dict.fromkeys(source, "missed") | statuses
    )
    return [
        (trip, *replica.get(trip, [None] * 4), sync_status)
        for trip, sync_status in statuses.items()
    ]


def test_single_pass_ingest_matches_daily_polling_and_is_idempotent(
    spark, data_dir, tmp_path
):
    expected = simulate_daily_polling(data_dir)
    assert {row[-1] for row in expected} >= {"current", "stale", "orphaned"}
    for _ in range(2):
        assert_rows_equal(
            polling.high_water_mark_ingest(spark, data_dir, out=str(tmp_path)), expected
        )


def test_poll_fetches_only_rows_above_saved_high_water_mark(spark, tmp_path):
    schema = "trip_id bigint, pu_zone_id bigint, fare double, status string, updated_at timestamp_ntz"
    for fare, times in (
        (1.0, [None, "08:00", "08:00"]),
        (2.0, [None, "08:00", "08:00:00.000001"]),
    ):
        source = [
            (trip, 1, fare, "paid", time and at(time))
            for trip, time in enumerate(times)
        ]
        polling.PollingReplica(spark, str(tmp_path)).poll(
            literal_rows(spark, source, schema)
        )
    assert_rows_equal(
        polling.PollingReplica(spark, str(tmp_path)).read().select("trip_id", "fare"),
        enumerate([1.0, 1.0, 2.0]),
    )
