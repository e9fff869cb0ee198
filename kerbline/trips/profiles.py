"""Profile the trips table to guide the choice of data layout and join strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.operators import profiling
from kerbline.sources.parquet import read_table


def predicate_selectivity(
    spark: SparkSession,
    data_dir: str,
    zone: int = defaults.BUSY_ZONE,
    week: Interval = defaults.WEEK,
    day: Interval = defaults.MONDAY,
) -> DataFrame:
    """Report the fraction of trips matching each common filter. Only selective filters justify tuning the layout."""
    in_zone = F.col("pu_zone_id") == zone
    filters = {
        "payment_1": F.col("payment_type") == 1,
        f"zone_{zone}": in_zone,
        "week": week.contains("pickup_ts"),
        f"zone_{zone}_week": in_zone & week.contains("pickup_ts"),
        f"zone_{zone}_day": in_zone & day.contains("pickup_ts"),
    }
    return profiling.selectivity(read_table(spark, data_dir, "trips"), filters)


def hot_drivers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent ``driver_id`` values, including null, with their share of all trips."""
    trips = read_table(spark, data_dir, "trips")
    total_trips = trips.agg(F.count("*")).scalar()
    return profiling.top_keys(trips, "driver_id", count, "trips").withColumn(
        "share", F.col("trips") / total_trips
    )


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew of each candidate join or partition key as the ratio of maximum to median rows per value."""
    key_columns = ["driver_id", "pu_zone_id", "do_zone_id", "payment_type"]
    return profiling.key_skew(read_table(spark, data_dir, "trips"), key_columns)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find drivers and pickup zones with at least ``share`` of all trips, using sketches to estimate counts."""
    return profiling.frequent_keys(
        read_table(spark, data_dir, "trips"), ["driver_id", "pu_zone_id"], share
    )
