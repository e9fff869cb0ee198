"""Transformations of the raw trip file, which uses the source column names and has no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.operators.periods import filter_by_intervals
from kerbline.sources import catalog
from kerbline.sources.parquet import read_table, table_path
from kerbline.sources.schemas import SCHEMAS
from kerbline.trips.rules import is_valid_fare, with_city

# Maps each standardised column name to its name in the source file.
SOURCE_COLUMN_NAMES = {
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "pu_zone_id": "pulocationid",
    "do_zone_id": "dolocationid",
    "passengers": "passenger_count",
    "distance_mi": "trip_distance",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}

FLEET_SIZE = 8000


def select_and_rename_columns(raw_df: DataFrame) -> DataFrame:
    """Select the ten required columns and standardise their names, leaving values unchanged."""
    return raw_df.selectExpr(
        *(
            f"{source_name} AS {name}"
            for name, source_name in SOURCE_COLUMN_NAMES.items()
        )
    )


def normalise(raw_df: DataFrame, period: Interval) -> DataFrame:
    """Conform trips in ``period`` to the data lake schema: standardised names, integer codes and pickup date ``dt``."""
    return select_and_rename_columns(
        filter_by_intervals(raw_df, "tpep_pickup_datetime", period)
    ).withColumns(
        {
            "passengers": F.col("passengers").try_cast("int"),
            "payment_type": F.col("payment_type").try_cast("int"),
            "dt": F.col("pickup_ts").cast("date"),
        }
    )


def enrich(
    raw_df: DataFrame, zones: DataFrame, fleet_size: int = FLEET_SIZE
) -> DataFrame:
    """Build fact rows with ``trip_id``, ``city`` and ``driver_id`` for trips eligible for fare reports.

    The raw file has no driver ID, so a synthetic one is hashed from the zone and the minute of the hour. Trip IDs
    are assigned directly after the scan, where a retried task sees the same rows in the same order.
    """
    facts_df = raw_df.where(is_valid_fare()).select(
        F.monotonically_increasing_id().alias("trip_id"),
        F.col("pulocationid").alias("zone_id"),
        F.col("total_amount").alias("fare"),
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
    )
    driver_id = F.pmod(F.xxhash64("zone_id", F.minute("pickup_ts")), F.lit(fleet_size))
    return with_city(facts_df, zones, "zone_id").select(
        "trip_id", driver_id.alias("driver_id"), "zone_id", "city", "fare", "pickup_ts"
    )


def normalise_trips(
    spark: SparkSession, data_dir: str, period: Interval = defaults.MONTH
) -> DataFrame:
    """Standardise the column names and types of raw trips, dropping pickups outside ``period``."""
    return normalise(read_table(spark, data_dir, "trips_raw"), period)


def enrich_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw trips to fact rows for joins, adding a trip ID, a city and a synthetic driver ID."""
    return enrich(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "zone_lookup"),
    )


def raw_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average total per pickup zone, using an external table over the raw files."""
    location = table_path(data_dir, "trips_raw")
    raw_df = catalog.register_table(
        spark,
        catalog.table_name_for("trips_raw", location),
        location,
        SCHEMAS["trips_raw"],
    )
    return raw_df.groupBy("pulocationid").agg(
        F.count("*").alias("trips"), F.avg("total_amount").alias("avg_fare")
    )
