"""Trip counts and totals per zone, day and driver. All use partial aggregation, which limits skew from hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.numbers import money_total, total
from kerbline.functions.time import Interval
from kerbline.operators.keyed import latest_per_key
from kerbline.operators.periods import filter_by_intervals
from kerbline.sources.parquet import read_table

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_BITS = 14


def zone_week_stats(
    spark: SparkSession,
    data_dir: str,
    zone: int = defaults.BUSY_ZONE,
    week: Interval = defaults.WEEK,
) -> DataFrame:
    """Return the trip count and average total amount for one pickup zone and week."""
    trips = filter_by_intervals(
        read_table(spark, data_dir, "trips"), "pickup_ts", week
    ).where(F.col("pu_zone_id") == zone)
    # avg would round a decimal mean to six places.
    avg_total = F.try_divide(
        F.sum("total_amount").cast("double"), F.count("total_amount")
    )
    return trips.agg(F.count("*").alias("trips"), avg_total.alias("avg_total"))


def zone_trips_on_day(
    spark: SparkSession, data_dir: str, day: Interval = defaults.MONDAY
) -> DataFrame:
    """Count pickups per zone for one day, from midnight (inclusive) to the next midnight (exclusive)."""
    trips = filter_by_intervals(read_table(spark, data_dir, "trips"), "pickup_ts", day)
    return trips.groupBy("pu_zone_id").agg(F.count("*").alias("trips"))


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of trips, distinct drivers and distinct ordered zone pairs per pickup date."""
    return (
        read_table(spark, data_dir, "trips")
        .groupBy(F.col("pickup_ts").cast("date").alias("dt"))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("driver_id").alias("drivers"),
            F.count_distinct("pu_zone_id", "do_zone_id").alias("zone_pairs"),
        )
    )


def approx_distinct_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers and destinations per pickup zone, plus a grand total row with a null zone.

    Only HyperLogLog sketches are shuffled, and the grand total is the union of the per-zone sketches.
    """
    sketch_columns = {
        "drivers_estimate": "driver_id",
        "destinations_estimate": "do_zone_id",
    }
    per_zone = (
        read_table(spark, data_dir, "trips")
        .groupBy("pu_zone_id")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    overall = per_zone.agg(
        total("trips").alias("trips"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    sketches = per_zone.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's trip count, total fare, distinct pickup zones, active days, and first and last pickup."""
    return (
        read_table(spark, data_dir, "trips")
        .where("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips"),
            money_total("total_amount").alias("total_fare"),
            F.count_distinct("pu_zone_id").alias("zones"),
            F.count_distinct(F.col("pickup_ts").cast("date")).alias("active_days"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )


def latest_trip_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trip for each driver, breaking ties by highest trip ID."""
    trips = read_table(spark, data_dir, "trips").where("driver_id IS NOT NULL")
    projected = trips.select(
        "driver_id", "trip_id", "pickup_ts", "pu_zone_id", "total_amount"
    )
    return latest_per_key(projected, ["driver_id"], ["pickup_ts", "trip_id"])
