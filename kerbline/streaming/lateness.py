"""Late event analysis: audit events dropped by the fare windows and profile out-of-order events in the log."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import floor_micros, duration_micros, to_micros
from kerbline.operators.sequences import Sequences, preceding_max
from kerbline.plans.measures import ObservedFrame
from kerbline.storage.manifest import Change
from kerbline.storage.table import Table
from kerbline.streaming import runner
from kerbline.streaming.events import accepted_events
from kerbline.streaming.log import read_log
from kerbline.streaming.watermark import PublishedWatermark
from kerbline.streaming.windows import ONE_MINUTE_WINDOWS, WindowConfig

log = logging.getLogger(__name__)

_DROPPED_SCHEMA = """
    log_partition bigint, log_offset bigint, city string, fare double, event_ts timestamp_ntz,
    window_end timestamp_ntz, watermark timestamp_ntz"""


def audit_dropped_events(
    records: DataFrame, path: str, windowing: WindowConfig = ONE_MINUTE_WINDOWS
) -> Table:
    """Append new events that arrived after their window closed to an audit table, with the watermark at arrival.

    Spark counts the rows a windowed stream drops but does not expose them, so run this on the same micro-batches.
    """
    table = Table.create(records.sparkSession, path, _DROPPED_SCHEMA)
    tracker = runner.BatchCommitTracker(table, table.progress)
    watermark = PublishedWatermark(table, windowing.delay)

    def audit_batch(events: DataFrame, batch_id: int) -> None:
        if tracker.is_applied(batch_id):
            return
        annotated = events.withColumns(
            {
                "window_end": windowing.end(windowing.start()),
                "watermark": watermark.column(),
            }
        )
        is_dropped = F.expr("window_end <= watermark")
        observed = ObservedFrame(
            annotated, last_event=F.max("event_ts"), dropped=F.count_if(is_dropped)
        )
        staged_dirs = table.stage(observed.rows.where(is_dropped))
        max_event_ts = observed.metrics["last_event"]
        dropped_count = observed.metrics["dropped"]
        properties = {
            **tracker.note(batch_id),
            **watermark.advance(max_event_ts),
            "dropped": dropped_count,
        }
        table.commit(Change("append", staged_dirs, properties=properties))
        log.info(
            "delivery %d: %d events dropped for being late", batch_id + 1, dropped_count
        )

    runner.start_foreach_batch(
        accepted_events(records).drop("event_key", "trip_id"),
        audit_batch,
        table.progress,
    )
    return table


def _with_preceding_max_time(records: DataFrame) -> DataFrame:
    """Return each event's ``time`` and the maximum preceding time in its log partition (``latest``), in microseconds.

    A log has few partitions, so each is a hot key. The running maximum is computed in slices to avoid skew.
    """
    sequences = Sequences(records, ["log_partition"], ["log_offset"])
    event_times = accepted_events(records).select(
        "log_partition", "log_offset", to_micros("event_ts").alias("time")
    )
    return sequences.scan(sequences.prepare(event_times), latest=preceding_max("time"))


def event_disorder_profile(
    spark: SparkSession, data_dir: str, tolerated: timedelta = ONE_MINUTE_WINDOWS.delay
) -> DataFrame:
    """Profile out-of-order events per log partition, including how many exceed the ``tolerated`` watermark delay."""
    delays = _with_preceding_max_time(read_log(spark, data_dir)).withColumn(
        "delay", F.expr("greatest(latest - time, 0)")
    )
    return delays.groupBy("log_partition").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") > 0).alias("out_of_order"),
        F.count_if(F.col("delay") > duration_micros(tolerated)).alias(
            f"beyond_{tolerated.total_seconds():g}s"
        ),
        F.expr("max(delay) div 1000").alias("max_delay_ms"),
    )


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays: Sequence[int] = (0, 5, 30, 60, 600, 3600),
    window: timedelta = ONE_MINUTE_WINDOWS.length,
) -> DataFrame:
    """Count the events that would arrive after their window closed, for each candidate watermark delay in seconds.

    Each log partition is evaluated independently, per record. A longer delay drops fewer events but adds latency.
    """
    lateness_micros = (
        F.col("latest") - floor_micros(F.col("time"), window) - duration_micros(window)
    )
    delay_stats = (
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("events"),
            F.count_if(
                lateness_micros >= duration_micros(timedelta(seconds=delay))
            ).alias("late_events"),
        )
        for delay in delays
    )
    counts = _with_preceding_max_time(read_log(spark, data_dir)).agg(
        F.array(*delay_stats).alias("outcomes")
    )
    return counts.select(F.inline("outcomes")).withColumn(
        "late_share", F.try_divide("late_events", "events")
    )
