"""Upsert fare windows into a keyed table to provide early results and corrections for late events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import moment
from kerbline.plans.measures import ObservedFrame
from kerbline.storage.keyed_table import KeyedTable
from kerbline.streaming import runner
from kerbline.streaming.events import accepted_events
from kerbline.streaming.watermark import PublishedWatermark
from kerbline.streaming.windows import (
    ONE_MINUTE_WINDOWS,
    WindowConfig,
    aggregate_fare_windows,
)

_KEY = ["window_start", "city"]
_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, city string, total_fare double, trips bigint,
    late_trips bigint, batch_id bigint"""


class LiveFares:
    """The latest totals per window and city, with the watermark up to which they are complete.

    Each micro-batch upserts the windows it changed. Late events within the ``grace`` period still update their window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace: timedelta = timedelta(0),
        windowing: WindowConfig = ONE_MINUTE_WINDOWS,
    ):
        self.spark = spark
        self.grace = grace
        self.windowing = windowing
        self.fares = KeyedTable(spark, path, _SCHEMA, _KEY, ["batch_id"])
        self.watermark = PublishedWatermark(self.fares.table, windowing.delay)
        self._progress = self.fares.table.progress
        self._marker = runner.BatchCommitTracker(self.fares.table, self._progress)

    def follow(self, records: DataFrame) -> None:
        """Process new lines from a stream, resuming from the checkpoint written by this or an earlier process."""
        windows = aggregate_fare_windows(
            accepted_events(records), self.windowing, self.grace
        )
        writer = windows.writeStream.outputMode("update").foreachBatch(self._upsert)
        runner.run(
            self.spark,
            writer,
            self._progress,
            runner.get_window_settings(self.spark, emit_on_close=False),
        )

    def early(self) -> DataFrame:
        """Return open and closed windows, with an ``is_complete`` flag and the watermark as ``complete_up_to``."""
        watermark = self.watermark.column()
        windows = self.fares.read().drop("late_trips", "batch_id")
        return windows.withColumns(
            {
                "is_complete": F.col("window_end") <= watermark,
                "complete_up_to": watermark,
            }
        )

    def closed(self) -> DataFrame:
        """Return closed windows, with the number of trips added after closing in ``late_trips``."""
        return (
            self.fares.read()
            .where(F.col("window_end") <= self.watermark.column())
            .drop("batch_id")
        )

    def _upsert(self, totals: DataFrame, batch_id: int) -> None:
        if self._marker.is_applied(batch_id):
            # The batch is already committed, but it must still be fully evaluated to update the state store.
            totals.write.format("noop").mode("append").save()
            return
        updates = ObservedFrame(
            self._with_late_trips(totals), last_event=F.max("last_event")
        )
        staged = self.fares.stage(
            updates.rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        watermark_properties = self.watermark.advance(updates.metrics["last_event"])
        self.fares.commit(
            staged, {**self._marker.note(batch_id), **watermark_properties}
        )

    def _with_late_trips(self, totals: DataFrame) -> DataFrame:
        """Add ``late_trips``: total trips minus on-time trips for closed windows, otherwise zero."""
        watermark = self.watermark.value()
        if watermark is None or not self.grace:
            return totals.withColumn("late_trips", F.lit(0).cast("bigint"))
        updatable = self.fares.read().where(self._starts_after(watermark - self.grace))
        on_time = updatable.selectExpr(
            "struct(window_start, city) AS place", "trips - late_trips AS on_time"
        )
        late_trips = F.when(
            F.col("window_end") <= moment(watermark),
            F.expr("trips - coalesce(on_time, 0)"),
        ).otherwise(0)
        return totals.join(
            on_time, F.struct(*_KEY) == F.col("place"), "left"
        ).withColumn("late_trips", late_trips)

    def _starts_after(self, window_end_cutoff: datetime) -> Column:
        return F.col("window_start") > moment(window_end_cutoff - self.windowing.length)
