"""Backfill of historical hours into the hourly pipeline's merge table."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.numbers import money_total
from kerbline.functions.time import HOUR, Interval
from kerbline.loads.hourly import HourlyPipeline
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.storage import writes
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table

log = logging.getLogger(__name__)

# Each step is one Spark job, so a failure loses at most one step's work.
HOURS_PER_STEP = 24 * 31

_HOURS_SCHEMA = "interval_start timestamp_ntz"


class Backfill:
    """A resumable backfill that records completed hours in ``done_hours`` and skips them on restart.

    Hours are recorded after they are loaded. A failure in between only causes them to be reloaded.
    """

    def __init__(self, pipeline: HourlyPipeline):
        self.pipeline = pipeline
        self.done = Table.create(
            pipeline.spark, f"{pipeline.path}/done_hours", _HOURS_SCHEMA
        )

    def pending(self, interval: Interval) -> list[datetime]:
        """Return the hours in the interval that are not yet marked as completed."""
        completed_df = (
            self.done.refresh().read().where(interval.contains("interval_start"))
        )
        return sorted(
            set(interval.hours())
            - {row.interval_start for row in completed_df.collect()}
        )

    def run(
        self, trips: DataFrame, interval: Interval, hours_per_step: int = HOURS_PER_STEP
    ) -> list[datetime]:
        """Load the interval's pending hours, validate the merge table, and return the hours loaded."""
        pending_hours = self.pending(interval)
        log.info(
            "%d of the %d hours in %s are left to load",
            len(pending_hours),
            len(interval.hours()),
            interval,
        )
        for start in range(0, len(pending_hours), hours_per_step):
            hours = pending_hours[start : start + hours_per_step]
            self.pipeline.load(trips, *_merge_consecutive_hours(hours))
            self.record(hours)
        self.pipeline.check()
        return pending_hours

    def record(self, hours: Sequence[datetime]) -> None:
        """Mark the given hours as completed."""
        writes.append(
            self.done,
            literal_rows(self.pipeline.spark, zip(hours), _HOURS_SCHEMA).coalesce(1),
        )

    def merged_hours(self, interval: Interval) -> DataFrame:
        """Return the merge table's row count and total fare for each hour in the interval, including empty hours."""
        totals_df = (
            self.pipeline.merged.read()
            .where(interval.contains("interval_start"))
            .groupBy("interval_start")
            .agg(
                F.count("*").alias("merged_rows"),
                money_total("fare_amount").alias("merged_fare"),
            )
        )
        hours_df = literal_rows(
            self.pipeline.spark, zip(interval.hours()), _HOURS_SCHEMA
        )
        return hours_df.join(totals_df, "interval_start", "left").fillna(
            {"merged_rows": 0}
        )


def _merge_consecutive_hours(hours: Iterable[datetime]) -> list[Interval]:
    """Merge hours, given in ascending order, into as few intervals as possible."""
    intervals: list[Interval] = []
    for hour in hours:
        start = (
            intervals.pop().start if intervals and intervals[-1].end == hour else hour
        )
        intervals.append(Interval(start, hour + HOUR))
    return intervals


def hourly_backfill(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[Interval] = (defaults.RUSH_HOUR, defaults.BACKFILL_DAYS),
    out: str | None = None,
) -> DataFrame:
    """Load each interval in ``spans``, reload them all to simulate an overlapping run, and return the merge table."""
    trips = read_table(spark, data_dir, "trips")
    pipeline = HourlyPipeline(spark, output_folder(spark, out, "hourly"))
    for interval in spans:
        pipeline.load(trips, interval)
    pipeline.load(trips, *spans)
    pipeline.check()
    return pipeline.merged.read().drop("dt", "loaded_at", "loaded_run")
