"""Aggregate fares per city in one-minute event-time windows, each emitted once when the watermark passes its end."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import (
    MINUTE,
    Interval,
    floor_micros,
    floor_time,
    from_micros,
    duration_micros,
    moment,
    interval_literal,
    to_micros,
)
from kerbline.operators.checks import require_unique
from kerbline.operators.periods import filter_by_intervals
from kerbline.sources.parquet import read_table, table_path
from kerbline.storage.folders import is_published, replacing_folder
from kerbline.storage.scratch import Checkpoint, output_folder
from kerbline.streaming import runner
from kerbline.streaming.events import accepted_events
from kerbline.streaming.log import stream_lines, stream_log
from kerbline.trips.events import serialize_events, extract_trip_events

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowConfig:
    """Tumbling windows of ``length``. The watermark trails the latest event time by ``delay``."""

    length: timedelta = MINUTE
    delay: timedelta = timedelta(seconds=5)

    def start(self) -> Column:
        """Return the start of the window containing ``event_ts``."""
        return floor_time("event_ts", self.length)

    def end(self, start: Column) -> Column:
        """Return the end of the window that begins at ``start``."""
        return start + interval_literal(self.length)


ONE_MINUTE_WINDOWS = WindowConfig()

_SINK_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, city string, total_fare double, trips bigint"


def aggregate_fare_windows(
    events: DataFrame, windowing: WindowConfig, grace: timedelta = timedelta(0)
) -> DataFrame:
    """Aggregate a stream's fares per window and city. A window accepts late events for ``grace`` after it closes.

    Partial aggregation runs before the shuffle, so a city with most of the events does not cause skew.
    """
    # Watermarks need zone-aware timestamps and start at the Unix epoch. Pre-epoch events still get their own windows.
    watermark_ts = F.timestamp_micros(F.greatest("time", F.lit(0)))
    window = F.window("clock", f"{duration_micros(windowing.length)} microseconds")
    return (
        events.withColumn("time", to_micros("event_ts"))
        .withColumn("clock", watermark_ts)
        .withWatermark(
            "clock", f"{duration_micros(windowing.delay + grace)} microseconds"
        )
        .groupBy(
            window, floor_micros(F.col("time"), windowing.length).alias("start"), "city"
        )
        .agg(
            F.sum("fare").alias("total_fare"),
            F.count("*").alias("trips"),
            F.max("event_ts").alias("last_event"),
        )
        .select(
            from_micros("start").alias("window_start"),
            windowing.end(from_micros("start")).alias("window_end"),
            "city",
            "total_fare",
            "trips",
            "last_event",
        )
    )


def emit_closed_windows(
    records: DataFrame,
    sink_path: str,
    checkpoint_dir: str,
    windowing: WindowConfig = ONE_MINUTE_WINDOWS,
) -> DataFrame:
    """Aggregate a stream of lines, append windows closed since the last run to a JSON sink and return its contents.

    Offsets and open window state are saved in ``checkpoint_dir``. Events for already emitted windows are dropped.
    """
    spark = records.sparkSession
    windows = aggregate_fare_windows(accepted_events(records), windowing).drop(
        "last_event"
    )
    writer = windows.writeStream.format("json").option("path", sink_path)
    query = runner.run(
        spark,
        writer,
        checkpoint_dir,
        runner.get_window_settings(spark, emit_on_close=True),
    )
    if dropped_count := sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    ):
        log.warning(
            "dropped late events for %d windows that had been emitted", dropped_count
        )
    return read_sink(spark, sink_path)


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Read the windows emitted so far, excluding uncommitted files from failed batches."""
    return spark.read.schema(_SINK_SCHEMA).json(sink_path)


def check_no_duplicate_windows(windows: DataFrame) -> None:
    """Raise if any window was emitted more than once for the same city."""
    require_unique(windows, ["window_start", "city"], "the sink")


def reconcile_windows(
    emitted: DataFrame, events: DataFrame, windowing: WindowConfig = ONE_MINUTE_WINDOWS
) -> DataFrame:
    """Reconcile a stream's emitted windows against a batch aggregation of all its events.

    The ``status`` is ``open`` (not yet closed), ``equal`` (trip counts match) or ``late`` (late events were dropped).
    """
    batch_totals = events.groupBy(windowing.start().alias("window_start"), "city").agg(
        F.count("*").alias("batch_trips"),
        F.sum("fare").alias("batch_fare"),
        F.max("event_ts").alias("last_event"),
    )
    expected = Checkpoint(batch_totals, last_event=F.max("last_event"))
    max_event_ts = expected.metrics["last_event"]
    is_open = (
        windowing.end(F.col("window_start")) > moment(max_event_ts - windowing.delay)
        if max_event_ts
        else F.lit(True)
    )
    stream_totals = emitted.selectExpr(
        "struct(window_start, city) AS place",
        "trips AS stream_trips",
        "total_fare AS stream_fare",
    )
    joined = expected.rows.join(
        stream_totals, F.struct("window_start", "city") == F.col("place"), "left"
    )
    status = (
        F.when(is_open, "open")
        .when(F.expr("batch_trips = stream_trips"), "equal")
        .otherwise("late")
    )
    return joined.drop("place", "last_event").withColumn("status", status)


def city_fares_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the event log into fare totals per city and minute, and return the closed windows."""
    output_dir = output_folder(spark, out, "fares")
    records = stream_log(spark, table_path(data_dir, "trip_log"))
    return emit_closed_windows(
        records, f"{output_dir}/windows", f"{output_dir}/progress"
    )


def raw_trips_to_city_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    period: Interval = defaults.MONTH,
) -> DataFrame:
    """Backfill fare windows per city by writing a period's raw trips as event lines and streaming them.

    The lines are read in one batch, so none is late and they need neither sorting nor consecutive IDs. A rerun
    for the same period reuses the existing lines and resumes from the checkpoint.
    """
    output_dir = f"{output_folder(spark, out, 'replay')}/{period.start:%Y%m%dT%H%M%S}-{period.end:%Y%m%dT%H%M%S}"
    if not is_published(spark, f"{output_dir}/lines"):
        raw_trips = filter_by_intervals(
            read_table(spark, data_dir, "trips_raw"), "tpep_pickup_datetime", period
        )
        events = extract_trip_events(
            raw_trips, read_table(spark, data_dir, "zone_lookup")
        )
        numbered = events.withColumn("event_no", F.monotonically_increasing_id() + 1)
        with replacing_folder(spark, f"{output_dir}/lines") as staging_dir:
            serialize_events(numbered, "event_no").select("line").write.text(
                staging_dir
            )
    return emit_closed_windows(
        stream_lines(spark, f"{output_dir}/lines"),
        f"{output_dir}/windows",
        f"{output_dir}/progress",
    )
