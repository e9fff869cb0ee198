import json
import re
import time
from datetime import datetime, timedelta
from itertools import count, product

import pytest

from kerbline.session import settings, shuffle_partitions
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_with_schema
from kerbline.sources.schemas import SCHEMAS
from kerbline.streaming import events, lateness, log_reports, publish, sql, windows
from kerbline.streaming.consumers import log_replay
from kerbline.streaming.log import from_kafka, stream_log
from kerbline.streaming.topics import Topic
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_jobs,
    create_data_dir,
    write_stream_file,
    get_physical_plan,
    query_duckdb,
)

# Fares by event time for each micro-batch. Fares are distinct powers of two, so a sum uniquely identifies its events.
MICRO_BATCHES = [
    {"07:40:00": 1.0, "08:00:10": 2.0, "08:01:05": 4.0},
    {"07:40:30": 8.0, "08:00:59": 16.0, "08:01:00": 32.0},
    {"08:02:06": 64.0},
]


def line(time_of_day: str, fare: float) -> str:
    return "k:" + json.dumps(
        {
            "trip_id": "k",
            "city": None,
            "fare": fare,
            "event_ts": f"2024-01-15 {time_of_day}",
        }
    )


@pytest.fixture
def deliveries(spark, tmp_path):
    """Write the micro-batches one at a time, yielding a new stream after each to simulate a job restart."""

    def generate_streams():
        offsets = count()
        for fares in MICRO_BATCHES:
            write_stream_file(
                tmp_path / "inbox",
                "trip_log",
                [(0, next(offsets), at("09:00"), line(*e)) for e in fares.items()],
            )
            yield stream_log(spark, f"{tmp_path}/inbox")

    return generate_streams()


@pytest.fixture
def finely_sliced_log(spark, tmp_path, as_if_large):
    """Yield a data directory with a synthetic event log that is split into over 2,000 slices.

    Some events are slightly late, and a few have timestamps so far ahead that events in many later slices become late.
    """

    def make_record(index: int) -> tuple:
        seconds = index - index % 11 * 4 + (5000 if index % 20_011 == 0 else 0)
        return (
            index % 3,
            index // 3,
            at("23:00"),
            line(f"{at('01:00') + timedelta(seconds=seconds):%H:%M:%S}", 1.0),
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 600}):
        yield create_data_dir(tmp_path, trip_log=map(make_record, range(70_000)))


@parametrize_jobs(
    (events.trip_log_parse, sql.TRIP_LOG_PARSE),
    (windows.city_fares_stream, sql.CITY_FARES_STREAM),
    (lateness.watermark_delay_tradeoff, sql.WATERMARK_DELAY_TRADEOFF),
    (log_reports.consumer_lag, sql.CONSUMER_LAG),
    (log_reports.compact_trip_log, sql.COMPACT_TRIP_LOG),
    (log_replay, sql.LOG_REPLAY),
)
def test_jobs_match_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_replay_matches_sql_and_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        replayed_df = windows.raw_trips_to_city_windows(
            spark, data_dir, out=str(tmp_path)
        )
        assert_matches_sql(replayed_df, data_dir, sql.RAW_TRIPS_TO_CITY_WINDOWS)


def test_consumer_reads_each_closed_window_exactly_once_after_restart(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        published_df = publish.city_fares_topic_publish(
            spark, data_dir, out=str(tmp_path)
        )
    assert_matches_sql(
        published_df.drop("record_value"), data_dir, sql.CITY_FARES_STREAM
    )
    for start, end, *fields, payload in published_df.collect():
        assert json.loads(payload) == dict(
            zip(published_df.columns, [str(start), str(end), *fields], strict=False)
        )


def test_kafka_url_is_parsed_into_connector_options():
    topic = Topic("kafka://one:9092,two:9092/fares")
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert topic.kafka_options(reading=False) == servers | {"topic": "fares"}
    assert topic.kafka_options(reading=True) == servers | {
        "subscribe": "fares",
        "startingOffsets": "earliest",
    }


def test_disorder_profile_matches_sql(spark, data_dir, either_size):
    assert_matches_sql(
        lateness.event_disorder_profile(spark, data_dir),
        data_dir,
        sql.EVENT_DISORDER_PROFILE,
    )


def test_disorder_profile_matches_sql_across_thousands_of_slices(
    spark, finely_sliced_log
):
    profile_df = lateness.event_disorder_profile(spark, finely_sliced_log)
    assert_matches_sql(profile_df, finely_sliced_log, sql.EVENT_DISORDER_PROFILE)


def test_delay_tradeoff_matches_sql_across_thousands_of_slices(
    spark, finely_sliced_log
):
    tradeoff_df = lateness.watermark_delay_tradeoff(spark, finely_sliced_log)
    assert_matches_sql(tradeoff_df, finely_sliced_log, sql.WATERMARK_DELAY_TRADEOFF)


def test_delay_tradeoff_plan_does_not_grow_with_slice_count(spark, finely_sliced_log):
    fine_plan = get_physical_plan(
        lateness.watermark_delay_tradeoff(spark, finely_sliced_log)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        coarse_plan = get_physical_plan(
            lateness.watermark_delay_tradeoff(spark, finely_sliced_log)
        )
    assert len(fine_plan) < 1.2 * len(coarse_plan)


def test_each_key_maps_to_single_partition(spark, data_dir):
    balance = log_reports.partition_key_balance(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in balance], query_duckdb(data_dir, sql.EVENTS_PER_KEY_CHOICE)
    )
    for row in balance:
        assert (
            len(row.partition_events) == 4 and sum(row.partition_events) == row.events
        )
        assert max(row.partition_events) >= row.largest_key_events


def decode_in_python(text: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def get_field(expected_type: type, name: str):
        return fields.get(name) if isinstance(fields.get(name), expected_type) else None

    key, separator, payload = text.partition(":")
    if not separator:
        return None, None, None, None, None, "no_key"
    try:
        fields = {
            **json.loads(payload, parse_int=float, parse_constant=reject_constant)
        }
    except (ValueError, TypeError):
        return key, None, None, None, None, "bad_json"
    try:
        ts_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,3})?",
            get_field(str, "event_ts"),
            re.ASCII,
        )
        event_ts = datetime.fromisoformat(ts_match[0])
    except (ValueError, TypeError):
        return key, None, None, None, None, "bad_time"
    return (
        key,
        get_field(str, "trip_id"),
        get_field(str, "city"),
        get_field(float, "fare"),
        event_ts,
        None,
    )


def test_decode_matches_strict_json_parser(spark):
    # Fuzz the decoder with synthetic lines, made by mutating short substrings at every position of a valid line.
    flat = 'trip-1:{"trip_id": "trip-1", "city": "Skél Isle", "fare": 12.5, "event_ts": "2024-02-29 23:59:59.12"}'
    nested = 'k:{"m": {"f": [1]}, "city": [1, {"x": null}], "fare": true, "event_ts": "2024-02-29 23:59:59", "z": -1e3}'
    fuzz_tokens = [
        "",
        *"\"\\:,{}[] \t'-+.e0169",
        "null",
        "true",
        "NaN",
        "\\u00e9",
        "\\n",
        '"x"',
        "{}",
        ', "fare2": [1]',
    ]
    lines = {
        flat + ",{}",
        flat + ",1]",
        f"k:[{flat[7:]}]",
        flat.replace('"', "'"),
        "k:",
        "k:null",
        "k:{}",
    }
    lines |= {
        flat.replace("12.5", value)
        for value in ['"12.5"', "1E+2", "-0", "1" * 40, '1, "fare": 1']
    }
    lines |= {
        flat.replace('"trip-1"', value)
        for value in ["7", '""', '"' + "long\\n" * 50_000 + '"']
    }
    for valid_line, token, num_removed in product(
        (flat, nested), fuzz_tokens, (0, 1, 4)
    ):
        lines |= {
            valid_line[:start] + token + valid_line[start + num_removed :]
            for start in range(len(valid_line) + 1)
        }
    decoded_df = events.decode(literal_rows(spark, zip(lines), "line string"))
    assert_rows_equal(decoded_df, [(text, *decode_in_python(text)) for text in lines])


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    write_stream_file(
        tmp_path / "inbox",
        "trip_log",
        [(0, 0, at("08:00"), "k:{cut"), (0, 1, at("08:00"), line("08:00:00", 1))],
    )
    events.parse_to_sink(
        stream_log(spark, f"{tmp_path}/inbox"),
        f"{tmp_path}/sink",
        f"{tmp_path}/progress",
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/sink/outcome=rejected")
    assert_rows_equal(
        rejected_df.select("log_offset", "problem", "line"), [(0, "bad_json", "k:{cut")]
    )


def test_windows_survive_restarts_and_are_emitted_once(spark, deliveries, tmp_path):
    sink_and_checkpoint = f"{tmp_path}/sink", f"{tmp_path}/progress"
    first_windows = [(at("07:40"), 1.0, 1), (at("08:00"), 2.0, 1)]
    for stream_df, expected in zip(
        deliveries,
        [first_windows, first_windows, [*first_windows, (at("08:01"), 36.0, 2)]],
        strict=True,
    ):
        assert_rows_equal(
            windows.emit_closed_windows(stream_df, *sink_and_checkpoint).drop(
                "window_end", "city"
            ),
            expected,
        )
    emitted_df = windows.emit_closed_windows(stream_df, *sink_and_checkpoint)
    assert (
        len(list(tmp_path.glob("progress/state/0/[0-9]*")))
        == shuffle_partitions(spark)
        > 1
    )

    all_events_df = events.accepted_events(
        read_with_schema(spark, f"{tmp_path}/inbox", SCHEMAS["trip_log"])
    )
    assert_rows_equal(
        windows.reconcile_windows(emitted_df, all_events_df).select(
            "batch_fare", "stream_fare", "status"
        ),
        [
            (9.0, 1.0, "late"),
            (18.0, 2.0, "late"),
            (36.0, 36.0, "equal"),
            (64.0, None, "open"),
        ],
    )


def test_audit_contains_only_events_dropped_by_watermark(deliveries, tmp_path):
    for stream_df in deliveries:
        audit_table = lateness.audit_dropped_events(stream_df, f"{tmp_path}/dropped")
    assert_rows_equal(
        audit_table.read().select("fare", "watermark"),
        [(8.0, at("08:01")), (16.0, at("08:01"))],
    )
    assert [snapshot.properties["dropped"] for snapshot in audit_table.snapshots] == [
        0,
        2,
        0,
    ]


def test_from_kafka_converts_messages_to_log_records(spark):
    messages_df = spark.range(1).selectExpr(
        "binary('k') AS key",
        "binary('{}') AS value",
        "3 AS partition",
        "9L AS offset",
        "TIMESTAMP '2024-01-15 08:00:00Z' AS timestamp",
    )
    assert_rows_equal(from_kafka(messages_df), [(3, 9, at("08:00"), "k:{}")])
