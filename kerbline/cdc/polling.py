"""Incremental replication by polling with a high-water mark on ``updated_at``, and checks for the resulting drift.

Polling needs no access to the source's log, but it misses deletes and any change with a stale or null timestamp.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.cdc.audits import count_orphaned_trips
from kerbline.cdc.changes import RECORD_FIELDS, get_current_state, read_changes
from kerbline.cdc.silver import to_row_versions
from kerbline.functions.time import from_micros, to_micros
from kerbline.operators.keyed import latest_per_key
from kerbline.plans.measures import ObservedFrame
from kerbline.sources.literals import literal_rows
from kerbline.storage.keyed_table import KeyedTable
from kerbline.storage.scratch import Checkpoint, output_folder

log = logging.getLogger(__name__)

_SCHEMA = "trip_id bigint, pu_zone_id bigint, fare double, status string, updated_at timestamp_ntz, fetch_no int"
_HIGH_WATER_MARK_KEY = "high-water mark in microseconds"


class PollingReplica(KeyedTable):
    """A polled replica whose watermark, the maximum ``updated_at`` fetched so far, is committed with its rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, keys=["trip_id"], sequence=["fetch_no"])

    @property
    def mark(self) -> int | None:
        return self.table.refresh().properties.get(_HIGH_WATER_MARK_KEY)

    def poll(self, source: DataFrame) -> None:
        """Upsert source rows above the watermark, or all rows if it is unset. The filter is pushed down."""
        watermark = self.mark
        self._store(
            source
            if watermark is None
            else source.where(F.col("updated_at") > from_micros(F.lit(watermark)))
        )

    def poll_daily(self, changes: DataFrame) -> None:
        """Simulate polling the source at the end of each day in ``changes``.

        The watermark never decreases, so a row is fetched by the first poll that sees it or not at all. Each day's
        watermark is the maximum timestamp from earlier days, so all polls can be computed in one pass.
        """
        first_seen = Checkpoint(_get_first_seen_rows(changes))
        watermarks: list[tuple[date, int | None]] = []
        watermark = self.mark
        for day, max_updated_at in sorted(
            first_seen.rows.groupBy("day").agg(F.max(to_micros("updated_at"))).collect()
        ):
            watermarks.append((day, watermark))
            watermark = _max_watermark(watermark, max_updated_at)
        with_watermark = first_seen.rows.join(
            F.broadcast(
                literal_rows(self.table.spark, watermarks, "day date, mark bigint")
            ),
            "day",
        )
        fetched = with_watermark.where(
            F.isnull("mark") | (to_micros("updated_at") > F.col("mark"))
        )
        self._store(latest_per_key(fetched, ["trip_id"], ["day"]))
        first_seen.release()

    def _store(self, fetched: DataFrame) -> None:
        with_fetch_no = fetched.withColumn(
            "fetch_no", F.lit(self.table.refresh().current_id + 1)
        )
        observed = ObservedFrame(with_fetch_no, newest=F.max(to_micros("updated_at")))
        staged = self.stage(observed.rows)
        self.commit(
            staged,
            {
                _HIGH_WATER_MARK_KEY: _max_watermark(
                    self.mark, observed.metrics["newest"]
                )
            },
        )


def _max_watermark(*watermarks: int | None) -> int | None:
    return max(
        (watermark for watermark in watermarks if watermark is not None), default=None
    )


def _get_first_seen_rows(changes: DataFrame) -> DataFrame:
    """Return each row version visible in the source at the end of a day, with the first ``day`` it was visible."""
    versions = to_row_versions(changes).withColumn(
        "day", F.col("committed_at").cast("date")
    )
    daily_latest = latest_per_key(versions, ["trip_id", "day"], ["lsn"])
    # After deduplication, a trip has at most one row per day regardless of how often it changed.
    prior_days_window = (
        Window.partitionBy("trip_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = daily_latest.withColumn(
        "is_overtaken", F.col("lsn") <= F.max("lsn").over(prior_days_window)
    )
    return flagged.where("is_overtaken IS NOT TRUE AND NOT is_deleted").select(
        "trip_id", *RECORD_FIELDS, "day"
    )


def compare_replica_to_source(replica: DataFrame, source: DataFrame) -> DataFrame:
    """Classify each trip in either table as orphaned, missed, stale or current, and include the replica's values."""
    record = F.struct(*RECORD_FIELDS)
    replica_rows = replica.select("trip_id", record.alias("copy"))
    source_rows = source.select("trip_id", record.alias("source"))
    verdict_expr = """
        CASE WHEN source IS NULL THEN 'orphaned' WHEN copy IS NULL THEN 'missed'
             WHEN copy <=> source THEN 'current' ELSE 'stale' END AS verdict"""
    return replica_rows.join(source_rows, "trip_id", "full").selectExpr(
        "trip_id", "copy.*", verdict_expr
    )


def high_water_mark_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the billing records by daily polling and reconcile each trip against the source."""
    changes = read_changes(spark, data_dir)
    replica = PollingReplica(spark, output_folder(spark, out, "polled"))
    replica.poll_daily(changes)
    audit = count_orphaned_trips({"polled": replica.read()}, changes).first()
    log.info(
        "%s: %d of the copy's %d trips are deleted at the source",
        audit.result,
        audit.failures,
        audit.copy_rows,
    )
    return compare_replica_to_source(replica.read(), get_current_state(changes))
