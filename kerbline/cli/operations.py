"""Operations run by a scheduler or an operator, on sources and tables identified by path."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.cdc import audits, bronze, changes
from kerbline.cdc.polling import PollingReplica
from kerbline.cdc.silver import SilverTrips
from kerbline.cdc.topic import TopicSink
from kerbline.dimensions.drivers import DriverDimension
from kerbline.functions.numbers import total
from kerbline.functions.time import HOUR, Interval
from kerbline.graph import load as graph_load
from kerbline.graph.paths import find_shortest_paths
from kerbline.graph.rank import write_back_scores
from kerbline.graph.traversals import traverse
from kerbline.lake import compaction, dated, filter_usage, upkeep
from kerbline.loads.backfill import HOURS_PER_STEP, Backfill
from kerbline.loads.hourly import HourlyPipeline
from kerbline.plans.stragglers import straggler_report
from kerbline.plans.tasks import read_tasks
from kerbline.sources import inventory, jdbc
from kerbline.sources.parquet import read_with_schema, stream_with_schema
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage.keyed_table import KeyedTable, open_table
from kerbline.storage.table import MIN_RETENTION, Table
from kerbline.streaming import lateness, windows
from kerbline.streaming.consumers import LogArchive
from kerbline.streaming.events import accepted_events
from kerbline.streaming.live import LiveFares
from kerbline.streaming.log import stream_lines, stream_log
from kerbline.streaming.publish import publish_closed_windows
from kerbline.streaming.topics import Topic
from kerbline.trips import load as trips_load


def load_trips(
    spark: SparkSession, trips: str, zones: str, out: str, limit: int = 0
) -> DataFrame:
    """Load raw trip and zone files (CSV or Parquet) into typed tables. A limit of 0 loads all trips."""
    return trips_load.load_trips(spark, trips, zones, out, limit).trips.read()


def load_graph(
    spark: SparkSession, airports: str, airlines: str, routes: str, out: str
) -> DataFrame:
    """Load the airport, airline and route files (headerless CSV or Parquet) into node and edge tables."""
    return graph_load.load_graph(spark, airports, airlines, routes, out).routes.read()


def score_graph(spark: SparkSession, graph: str) -> DataFrame:
    """Write each airport's PageRank to the node table of a stored graph."""
    return write_back_scores(graph_load.StoredGraph.open(spark, graph))


def traverse_graph(
    spark: SparkSession,
    graph: str,
    origin: str,
    target: str,
    max_legs: int = defaults.MAX_LEGS,
) -> DataFrame:
    """Find an origin's direct and one-connection destinations in a stored graph, and its shortest path to a target."""
    return traverse(
        graph_load.StoredGraph.open(spark, graph).read(), origin, target, max_legs
    )


def graph_journeys(
    spark: SparkSession, graph: str, origin: str, fewest_stops: bool = False
) -> DataFrame:
    """Find the shortest path, by flights or stops, from an origin to every reachable airport in a stored graph."""
    weight = F.col("stops") if fewest_stops else F.lit(1)
    return find_shortest_paths(
        graph_load.StoredGraph.open(spark, graph).read(), origin, weight
    )


def _read_source_trips(
    spark: SparkSession, source: str, interval: Interval
) -> DataFrame:
    if source.startswith("jdbc:"):
        return jdbc.read_interval(spark, source, "trips", "pickup_ts", interval)
    return read_with_schema(spark, source, SCHEMAS["trips"])


def load_interval(
    spark: SparkSession, source: str, start: datetime, end: datetime, out: str
) -> DataFrame:
    """Run the hourly pipeline once for an interval of any length. The source is a Parquet path or a JDBC URL."""
    interval = Interval(start, end)
    pipeline = HourlyPipeline(spark, out)
    pipeline.run(_read_source_trips(spark, source, interval), interval)
    return pipeline.counts()


def restage_hours(
    spark: SparkSession, source: str, start: datetime, end: datetime, out: str
) -> DataFrame:
    """Restage a range of hours, overwriting each with the trips currently in the source."""
    interval = Interval(start, end)
    pipeline = HourlyPipeline(spark, out)
    pipeline.stage(_read_source_trips(spark, source, interval), interval)
    return pipeline.staged_hours().where(interval.contains("interval_start"))


def backfill(
    spark: SparkSession,
    source: str,
    first_hour: datetime,
    last_hour: datetime,
    out: str,
    hours_per_step: int = HOURS_PER_STEP,
) -> DataFrame:
    """Backfill an inclusive range of hours, skipping those already marked complete. Rerun to resume."""
    interval = Interval(first_hour, last_hour + HOUR)
    job = Backfill(HourlyPipeline(spark, out))
    job.run(_read_source_trips(spark, source, interval), interval, hours_per_step)
    return job.merged_hours(interval)


def stream_fares(
    spark: SparkSession, source: str, sink: str, progress: str, text: bool = False
) -> DataFrame:
    """Append closed fare windows to a JSON sink. The source is Parquet, kafka://servers/topic or text lines."""
    records = stream_lines(spark, source) if text else stream_log(spark, source)
    emitted = windows.emit_closed_windows(records, sink, progress)
    windows.check_no_duplicate_windows(emitted)
    return emitted


def publish_fares(
    spark: SparkSession, source: str, topic: str, progress: str
) -> DataFrame:
    """Publish closed fare windows as JSON records. Source and topic are each kafka://servers/topic or a directory."""
    return publish_closed_windows(stream_log(spark, source), Topic(topic), progress)


def live_fares(
    spark: SparkSession, source: str, table: str, grace: timedelta = timedelta(0)
) -> DataFrame:
    """Maintain a table of open and closed fare windows. Late events update them during the grace period."""
    fares = LiveFares(spark, table, grace)
    fares.follow(stream_log(spark, source))
    return fares.early()


def audit_late_events(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Record the late events dropped by the windowed fare aggregation."""
    return lateness.audit_dropped_events(stream_log(spark, source), table).read()


def reconcile_fares(spark: SparkSession, source: str, sink: str) -> DataFrame:
    """Reconcile the windows in a sink against a batch aggregation of the log's Parquet files."""
    events = accepted_events(read_with_schema(spark, source, SCHEMAS["trip_log"]))
    return windows.reconcile_windows(windows.read_sink(spark, sink), events)


def archive_log(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Copy each new event log record to a table exactly once."""
    archive = LogArchive(spark, table)
    archive.follow(stream_log(spark, source))
    return archive.table.read()


def _read_change_stream(spark: SparkSession, source: str, envelopes: bool) -> DataFrame:
    return (changes.stream_envelopes if envelopes else changes.stream_changes)(
        spark, source
    )


def land_changes(
    spark: SparkSession, source: str, table: str, envelopes: bool = False
) -> DataFrame:
    """Append new CDC records from Parquet or JSON envelopes to the bronze table."""
    return bronze.ingest_changes(
        _read_change_stream(spark, source, envelopes), table
    ).read()


def merge_changes(
    spark: SparkSession, source: str, table: str, envelopes: bool = False
) -> DataFrame:
    """Merge new CDC records from Parquet or JSON envelopes into the silver table."""
    silver = SilverTrips(spark, table)
    silver.follow(_read_change_stream(spark, source, envelopes))
    return silver.current()


def land_topic(spark: SparkSession, topic: str, out: str) -> DataFrame:
    """Ingest new JSON envelopes from kafka://servers/topic or a directory of records, quarantining invalid ones."""
    topic_sink = TopicSink(spark, out)
    topic_sink.follow(Topic(topic).stream(spark))
    return topic_sink.read()


def poll_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Replicate billing records from a Parquet source that were updated after the last poll's high-water mark."""
    replica = PollingReplica(spark, table)
    replica.poll(spark.read.parquet(source))
    return replica.read()


def find_orphans(spark: SparkSession, source: str, copies: Sequence[str]) -> DataFrame:
    """Count the trips in each Parquet replica that do not exist in the source according to the change feed."""
    feed = changes.filter_valid_changes(
        read_with_schema(spark, source, SCHEMAS["trip_cdc"])
    )
    return audits.count_orphaned_trips(
        {path: read_with_schema(spark, path, "trip_id bigint") for path in copies}, feed
    )


def merge_drivers(
    spark: SparkSession, drivers: str, source: str, table: str
) -> DataFrame:
    """Merge new driver records into the dimension, initialising it from the drivers table if needed."""
    dimension = DriverDimension(spark, table)
    dimension.open(read_with_schema(spark, drivers, SCHEMAS["drivers"]))
    dimension.follow(stream_with_schema(spark, source, SCHEMAS["driver_changes"]))
    dimension.check()
    return dimension.read()


def replace_days(spark: SparkSession, trips: str, table: str) -> DataFrame:
    """Overwrite the date partitions present in a batch of trips, creating the table if needed."""
    batch = read_with_schema(spark, trips, SCHEMAS["trips"])
    target = Table.create(spark, table, dated.with_pickup_date(batch).schema, ["dt"])
    dated.overwrite_date_partitions(target, batch)
    return dated.compute_daily_totals(target)


def sync_dates(spark: SparkSession, name: str) -> DataFrame:
    """Sync a catalog table's date partitions with the directories in storage."""
    return dated.sync_date_partitions(spark, name)


def lake_inventory(spark: SparkSession, prefix: str) -> DataFrame:
    """Report the file count, row count and size of each table and directory under a prefix."""
    return inventory.inventory(spark, prefix)


def layout_advice(
    spark: SparkSession, query_log: str, rows: str, name: str
) -> DataFrame:
    """Recommend partition and sort columns for a table from a Parquet query log whose query_text references it."""
    queries = read_with_schema(spark, query_log, "query_text string")
    return filter_usage.recommend_layout(queries, spark.read.parquet(rows), name)


def find_stragglers(
    spark: SparkSession, event_log: str, factor: float = 2.0
) -> DataFrame:
    """Compare each stage's largest task with its median task, using any application's uncompressed event log."""
    return straggler_report(read_tasks(spark, event_log), factor)


def read_snapshot(
    spark: SparkSession, table: str, snapshot: int | None = None
) -> DataFrame:
    """Read a versioned table as of the given snapshot, defaulting to the current one."""
    return open_table(spark, table).read(snapshot)


def list_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """List the readable snapshots of a versioned table."""
    return inventory.table_snapshots(Table(spark, table))


def list_files(
    spark: SparkSession, table: str, snapshot: int | None = None
) -> DataFrame:
    """List the data files of a versioned table with their sizes and row counts."""
    return inventory.table_files(Table(spark, table), snapshot)


def compact(
    spark: SparkSession, table: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a versioned table's small files, committing a new snapshot with the same rows."""
    versioned_table = open_table(spark, table)
    if isinstance(versioned_table, KeyedTable):
        versioned_table.fold()
    else:
        compaction.compact(versioned_table, target_bytes=target_bytes)
    return inventory.partition_sizes(Table(spark, table))


def rollback(spark: SparkSession, table: str, snapshot: int) -> DataFrame:
    """Roll a table back to an earlier snapshot without rewriting data."""
    Table(spark, table).rollback(snapshot)
    return list_snapshots(spark, table)


def expire(
    spark: SparkSession,
    table: str,
    retention: timedelta = MIN_RETENTION,
    force: bool = False,
) -> DataFrame:
    """Expire snapshots older than the retention period. A retention under seven days requires force.

    Orphaned directories from earlier runs are not removed, but are reported as ``left_over`` with their size.
    """
    expiry = open_table(spark, table).expire(retention, force=force)
    updated_table = Table(spark, table)
    orphan_paths = [updated_table.location(folder) for folder in expiry.left_over]
    return inventory.data_files(spark, orphan_paths).agg(
        F.lit(len(updated_table.snapshots)).alias("snapshots_kept"),
        F.lit(len(expiry.expired)).alias("snapshots_expired"),
        F.lit(len(expiry.removed)).alias("folders_removed"),
        F.from_json(F.lit(json.dumps(orphan_paths)), "array<string>").alias(
            "left_over"
        ),
        total("bytes").alias("left_over_bytes"),
    )


def rehearse_upkeep(
    spark: SparkSession, table: str, mistaken_delete: str, amount: str = "fare_amount"
) -> DataFrame:
    """Compact, delete by SQL predicate, roll back and expire as a drill. Use a copy, as table history is lost."""
    return upkeep.run_maintenance_drill(
        Table(spark, table), F.expr(mistaken_delete), amount
    )


OPERATIONS = (
    load_trips,
    load_graph,
    score_graph,
    traverse_graph,
    graph_journeys,
    load_interval,
    restage_hours,
    backfill,
    stream_fares,
    publish_fares,
    live_fares,
    audit_late_events,
    reconcile_fares,
    archive_log,
    land_changes,
    merge_changes,
    land_topic,
    poll_source,
    find_orphans,
    merge_drivers,
    replace_days,
    sync_dates,
    lake_inventory,
    layout_advice,
    find_stragglers,
    read_snapshot,
    list_snapshots,
    list_files,
    compact,
    rollback,
    expire,
    rehearse_upkeep,
)
