"""Daily snapshots of the silver trips table, with time travel and snapshot expiration."""

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.cdc.changes import read_changes
from kerbline.cdc.silver import SilverTrips, to_row_versions
from kerbline.functions.numbers import total
from kerbline.operators.keyed import latest_per_key
from kerbline.sources.literals import literal_rows
from kerbline.storage.manifest import Snapshot
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import MIN_RETENTION

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ["row_count", "added", "removed"]


def commit_daily_snapshots(silver: SilverTrips, changes: DataFrame) -> None:
    """Commit one snapshot for each day of changes after the table's latest snapshot.

    Late-arriving changes from that snapshot's date or earlier are committed first, as an extra snapshot for that date.
    """
    versions = to_row_versions(changes)
    day = F.col("committed_at").cast("date")
    if snapshots := silver.table.refresh().snapshots:
        last_day = F.lit(snapshots[-1].committed_at.date())
        existing = silver.read().selectExpr("trip_id AS held_id", "lsn AS held_lsn")
        prior_versions = latest_per_key(
            versions.where(day <= last_day), ["trip_id"], ["lsn"]
        )
        late_arrivals = prior_versions.join(
            existing, F.expr("trip_id = held_id AND lsn <= held_lsn"), "anti"
        )
        versions = versions.where(day > last_day).unionByName(late_arrivals)
        day = F.greatest(day, last_day)
    silver.upsert_days(versions, day)


def compute_snapshot_metrics(silver: SilverTrips) -> DataFrame:
    """Compute ``row_count``, ``total_fare`` and the ``added`` and ``removed`` trip counts for each readable snapshot.

    Reading each snapshot separately would rescan older files. Instead, each file is read once, and rows are
    aggregated by their validity range before each range is exploded into individual snapshots.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("since")
    range_totals = (
        silver.history()
        .where(~F.col("is_deleted"))
        .withColumn(
            "enters", ~F.lag("until").over(trip_window).eqNullSafe(F.col("since"))
        )
        .withColumn(
            "leaves", ~F.lead("since").over(trip_window).eqNullSafe(F.col("until"))
        )
        .groupBy("since", "until")
        .agg(
            F.count("*").alias("rows"),
            F.sum("fare").alias("fare"),
            F.count_if("enters").alias("entering"),
            F.count_if("leaves").alias("leaving"),
        )
    )
    snapshot_no = F.col("snapshot_no")
    metrics = (
        range_totals.withColumn("snapshot_no", F.explode(F.sequence("since", "until")))
        .groupBy("snapshot_no")
        .agg(
            total(F.when(snapshot_no < F.col("until"), F.col("rows"))).alias(
                "row_count"
            ),
            F.sum(F.when(snapshot_no < F.col("until"), F.col("fare"))).alias(
                "total_fare"
            ),
            total(F.when(snapshot_no == F.col("since"), F.col("entering"))).alias(
                "added"
            ),
            total(F.when(snapshot_no == F.col("until"), F.col("leaving"))).alias(
                "removed"
            ),
        )
    )
    snapshot_dates = _build_snapshot_dates(silver.table.spark, silver.table.snapshots)
    return snapshot_dates.join(metrics, "snapshot_no", "left").fillna(0, _COUNT_COLUMNS)


def _build_snapshot_dates(
    spark: SparkSession, snapshots: Sequence[Snapshot]
) -> DataFrame:
    rows = [(snapshot.id, snapshot.committed_at.date()) for snapshot in snapshots]
    return literal_rows(spark, rows, "snapshot_no int, snapshot_date date")


def snapshot_time_travel(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Commit the CDC feed as daily snapshots and return the metrics for each snapshot."""
    silver = SilverTrips(spark, output_folder(spark, out, "daily"))
    commit_daily_snapshots(silver, read_changes(spark, data_dir))
    return compute_snapshot_metrics(silver).withColumn(
        "is_latest", F.col("snapshot_no") == silver.table.current_id
    )


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    retention: timedelta = MIN_RETENTION,
    force: bool = False,
) -> DataFrame:
    """Commit daily snapshots, expire those more than ``retention`` before the latest, and report what is retained."""
    silver = SilverTrips(spark, output_folder(spark, out, "daily"))
    commit_daily_snapshots(silver, read_changes(spark, data_dir))
    snapshots = list(
        {
            snapshot.committed_at: snapshot for snapshot in silver.table.snapshots
        }.values()
    )
    expiry = silver.expire(
        retention, now=snapshots[-1].committed_at if snapshots else None, force=force
    )
    log.info(
        "expired %d snapshots, removed %d folders and left %d of earlier runs",
        *map(len, astuple(expiry)),
    )
    retained_metrics = compute_snapshot_metrics(silver).select(
        "snapshot_no", "row_count", "total_fare"
    )
    report = _build_snapshot_dates(spark, snapshots).join(
        retained_metrics, "snapshot_no", "left"
    )
    return report.selectExpr(
        "snapshot_date", "row_count IS NOT NULL AS retained", "row_count", "total_fare"
    )
