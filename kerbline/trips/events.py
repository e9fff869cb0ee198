"""Convert raw trips into numbered ``key:json`` lines for the event log."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions import ColumnOrName, as_column
from kerbline.functions.text import to_keyed_json_line
from kerbline.functions.time import Interval, time_text
from kerbline.operators.numbering import with_row_number
from kerbline.operators.periods import filter_by_intervals
from kerbline.plans.measures import ObservedFrame
from kerbline.sources.parquet import read_table
from kerbline.storage.folders import replacing_folder
from kerbline.storage.scratch import output_folder
from kerbline.trips.rules import is_valid_fare, with_city

log = logging.getLogger(__name__)

_ID_DIGITS = 6


def extract_trip_events(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``event_ts``, ``city`` and ``fare`` for raw trips that have a pickup time and qualify for fare reports."""
    valid_trips = raw_trips.where(
        is_valid_fare() & F.col("tpep_pickup_datetime").isNotNull()
    )
    projected = valid_trips.selectExpr(
        "tpep_pickup_datetime AS event_ts", "pulocationid", "total_amount AS fare"
    )
    return with_city(projected, zones, "pulocationid").select(
        "event_ts", "city", "fare"
    )


def format_event_id(event_no: ColumnOrName) -> Column:
    """Format an ID such as ``trip-000042``. The width is dynamic because ``lpad`` would truncate longer numbers."""
    digits = as_column(event_no).cast("string")
    return F.concat(
        F.lit("trip-"),
        F.lpad(digits, F.greatest(F.length(digits), F.lit(_ID_DIGITS)), "0"),
    )


def serialize_events(events: DataFrame, event_no: ColumnOrName) -> DataFrame:
    """Return each event's payload fields, at cent and second precision, and its serialized ``line``."""
    payload = events.select(
        format_event_id(event_no).alias("trip_id"),
        "city",
        F.round("fare", 2).alias("fare"),
        time_text("event_ts").alias("event_ts"),
    )
    return payload.withColumn("line", to_keyed_json_line("trip_id", payload.columns))


def export_events(
    raw_trips: DataFrame, zones: DataFrame, period: Interval, path: str
) -> DataFrame:
    """Overwrite ``path`` with the period's events, numbered from 1 and sorted across files."""
    events = extract_trip_events(
        filter_by_intervals(raw_trips, "tpep_pickup_datetime", period), zones
    )
    numbered = with_row_number(events, events.columns, "event_no")
    observed = ObservedFrame(
        serialize_events(numbered.orderBy("event_no"), "event_no"),
        events=F.count("*"),
        first=F.min("event_ts"),
        last=F.max("event_ts"),
    )
    with replacing_folder(raw_trips.sparkSession, path) as staging_dir:
        observed.rows.select("line").write.text(staging_dir)
    log.info("wrote %(events)d events, from %(first)s to %(last)s", observed.metrics)
    return serialize_events(numbered, "event_no")


def export_trip_events(
    spark: SparkSession,
    data_dir: str,
    hour: Interval = defaults.RUSH_HOUR,
    out: str | None = None,
) -> DataFrame:
    """Write one hour of raw trips as keyed JSON lines in time order, and return the events."""
    raw_trips = read_table(spark, data_dir, "trips_raw")
    zones = read_table(spark, data_dir, "zone_lookup")
    return export_events(raw_trips, zones, hour, output_folder(spark, out, "events"))


def number_all_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all valid raw trips consecutively by time, city and fare, and derive each trip ID from its number."""
    events = extract_trip_events(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "zone_lookup"),
    )
    numbered = with_row_number(events, events.columns, "event_no")
    return numbered.select(
        "event_no", format_event_id("event_no").alias("trip_id"), *events.columns
    )
