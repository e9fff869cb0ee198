"""The hourly pipeline: source to ``staging``, then to ``merged`` and, for comparison, ``appended``.

Staged rows are tagged with the start of their interval, usually an hour. Staging overwrites the rows with that tag and
the merge is keyed on trip id, so both steps are idempotent and intervals may overlap. The append is not idempotent: it
shows how a retry creates duplicates when there is no merge key.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.numbers import money_total
from kerbline.functions.time import HOUR, Interval, floor_time, moment
from kerbline.operators.checks import require_unique
from kerbline.operators.keyed import union_all
from kerbline.operators.periods import filter_by_intervals, in_any_interval
from kerbline.plans.measures import ObservedFrame
from kerbline.session import run_concurrently
from kerbline.sources.parquet import read_table
from kerbline.storage import writes
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table

log = logging.getLogger(__name__)

_STAGED_SCHEMA = """
    trip_id bigint, interval_start timestamp_ntz, pickup_ts timestamp_ntz, pu_zone_id bigint,
    fare_amount decimal(10,2), dt date"""
_LOADED_SCHEMA = f"{_STAGED_SCHEMA}, loaded_at timestamp_ntz, loaded_run int"


class HourlyPipeline:
    """The staging, append and merge tables under one path. Any number of whole hours can be loaded in one Spark job.

    Each table has one directory per day and write. An hour that was loaded on its own can therefore be replaced on
    its own, while a one-year backfill creates hundreds of directories rather than thousands.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.staging = Table.create(spark, f"{path}/staging", _STAGED_SCHEMA, ["dt"])
        self.appended = Table.create(spark, f"{path}/appended", _LOADED_SCHEMA, ["dt"])
        self.merged = Table.create(spark, f"{path}/merged", _LOADED_SCHEMA, ["dt"])

    def stage(self, trips: DataFrame, *intervals: Interval) -> list[datetime]:
        """Overwrite the given hours in staging with the source trips, and return the hours that have no trips."""
        hours = _distinct_hours(intervals)
        extract = ObservedFrame(
            _to_hourly_staging_rows(
                filter_by_intervals(trips, "pickup_ts", *intervals)
            ),
            hours=F.collect_set("interval_start"),
        )
        writes.replace_where(
            self.staging,
            in_any_interval("interval_start", *intervals),
            extract.rows,
            partitions=_distinct_dates(hours),
        )
        empty_hours = sorted(hours - set(extract.metrics["hours"]))
        if empty_hours:
            log.warning(
                "%d of %d hours staged no rows: %s",
                len(empty_hours),
                len(hours),
                ", ".join(map(str, empty_hours)),
            )
        return empty_hours

    def stage_all(self, trips: DataFrame) -> None:
        """Overwrite staging with all source trips, for the initial full load of a new pipeline."""
        writes.overwrite(self.staging, _to_hourly_staging_rows(trips))

    def stage_interval(self, trips: DataFrame, interval: Interval) -> DataFrame:
        """Stage an interval of any length, overwriting rows with the same ``interval_start``, and return the new rows."""
        start = moment(interval.start)
        dates = _distinct_dates([interval.start])
        extract = ObservedFrame(
            _to_staging_rows(filter_by_intervals(trips, "pickup_ts", interval), start),
            staged=F.count("*"),
        )
        writes.replace_where(
            self.staging,
            F.col("interval_start") == start,
            extract.rows,
            partitions=dates,
        )
        staged_count = extract.metrics["staged"]
        log.log(
            logging.INFO if staged_count else logging.WARNING,
            "staged %d rows for %s",
            staged_count,
            interval,
        )
        return self._staged(dates).where(F.col("interval_start") == start)

    def merge(self, staged_df: DataFrame, run_no: int | None = None) -> None:
        """Upsert staged trips by id, preserving each trip's original ``loaded_at`` and ``loaded_run``."""
        writes.merge(
            self.merged,
            _with_load_metadata(staged_df, run_no),
            ["trip_id"],
            update=self.staging.schema.names,
        )

    def load(self, trips: DataFrame, *intervals: Interval) -> None:
        """Stage and merge the given hours."""
        self.stage(trips, *intervals)
        self.merge(
            self._staged(_distinct_dates(_distinct_hours(intervals))).where(
                in_any_interval("interval_start", *intervals)
            )
        )

    def run(self, trips: DataFrame, interval: Interval) -> None:
        """Execute a scheduled run: stage, append and merge any interval, then check that its merged trips are unique."""
        staged_df = self.stage_interval(trips, interval)
        run_concurrently(
            self.spark,
            lambda: writes.append(self.appended, _with_load_metadata(staged_df)),
            lambda: self.merge(staged_df),
        )
        self.check(staged_df)

    def check(self, batch_df: DataFrame | None = None) -> None:
        """Raise if the merge table has duplicate trip ids, optionally checking only the trips in ``batch_df``."""
        merged_df = self.merged.read()
        merged_df = (
            merged_df
            if batch_df is None
            else writes.filter_by_batch_keys(merged_df, batch_df, ["trip_id"])
        )
        require_unique(merged_df, ["trip_id"], "the merge table")

    def counts(self) -> DataFrame:
        """Return one row of metrics for the three tables as of this call, even if it is evaluated later."""
        tables = {
            "staged": self.staging,
            "appended": self.appended,
            "merged": self.merged,
        }
        combined_df = union_all(
            [
                table.read().select(F.lit(name).alias("tbl"), "trip_id", "fare_amount")
                for name, table in tables.items()
            ]
        )
        is_staged, is_appended, is_merged = (F.col("tbl") == name for name in tables)
        return combined_df.agg(
            F.count_if(is_staged).alias("staged_rows"),
            F.count_if(is_appended).alias("appended_rows"),
            F.count_distinct(F.when(is_appended, F.col("trip_id"))).alias(
                "appended_ids"
            ),
            F.count_if(is_merged).alias("merged_rows"),
            money_total(F.when(is_merged, F.col("fare_amount"))).alias("merged_fare"),
        )

    def staged_hours(self) -> DataFrame:
        """Return the row count and total fare for each non-empty hour in staging."""
        by_hour = self.staging.read().groupBy("interval_start")
        return by_hour.agg(
            F.count("*").alias("staged_rows"),
            money_total("fare_amount").alias("staged_fare"),
        )

    def _staged(self, dates: set[str]) -> DataFrame:
        return self.staging.scan(writes.partition_folders(self.staging, dates))


def _to_staging_rows(trips: DataFrame, start: Column) -> DataFrame:
    """Project trips to the staging schema, using the date of the interval start as the ``dt`` partition."""
    interval_start = start.alias("interval_start")
    partition_date = start.cast("date").alias("dt")
    return trips.select(
        "trip_id",
        interval_start,
        "pickup_ts",
        "pu_zone_id",
        "fare_amount",
        partition_date,
    )


def _to_hourly_staging_rows(trips: DataFrame) -> DataFrame:
    return _to_staging_rows(trips, floor_time("pickup_ts", HOUR))


def _with_load_metadata(staged_df: DataFrame, run_no: int | None = None) -> DataFrame:
    """Add the load audit columns and set the ``dt`` partition to the pickup date."""
    audit_columns = {
        "loaded_at": moment(datetime.now(UTC)),
        "loaded_run": F.lit(run_no).cast("int"),
    }
    return staged_df.withColumns(
        {"dt": F.col("pickup_ts").cast("date"), **audit_columns}
    )


def _distinct_hours(intervals: Sequence[Interval]) -> set[datetime]:
    return {hour for interval in intervals for hour in interval.hours()}


def _distinct_dates(timestamps: Collection[datetime]) -> set[str]:
    return {str(timestamp.date()) for timestamp in timestamps}


def hourly_trip_load(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = defaults.RUSH_HOUR,
    out: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Run the pipeline repeatedly for one interval to simulate retries, and return the table counts after each run.

    The second run doubles ``appended_rows`` and changes nothing else.
    """
    trips = read_table(spark, data_dir, "trips")
    pipeline = HourlyPipeline(spark, output_folder(spark, out, "hourly"))
    counts = []
    for run_no in range(1, runs + 1):
        pipeline.run(trips, interval)
        counts.append(pipeline.counts().select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(counts)


def overlapping_interval_load(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[Interval] = defaults.UNEVEN_RUN_INTERVALS,
    out: str | None = None,
) -> DataFrame:
    """Load arbitrary, possibly overlapping intervals and return the merge table, with one row per trip.

    ``loaded_run`` is the run that first inserted the trip, and ``staged_copies`` is its final row count in staging.
    """
    trips = read_table(spark, data_dir, "trips")
    pipeline = HourlyPipeline(spark, output_folder(spark, out, "hourly"))
    for run_no, interval in enumerate(intervals, start=1):
        pipeline.merge(pipeline.stage_interval(trips, interval), run_no)
    pipeline.check()
    merged_df = pipeline.merged.read().select(
        "trip_id", "pickup_ts", "pu_zone_id", "fare_amount", "loaded_run"
    )
    staged_counts_df = (
        pipeline.staging.read()
        .groupBy("trip_id")
        .agg(F.count("*").alias("staged_copies"))
    )
    return merged_df.join(staged_counts_df, "trip_id", "left").fillna(
        {"staged_copies": 0}
    )
