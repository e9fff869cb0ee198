"""Join trips to drivers. The join key is skewed: a few drivers account for a large share of all trips.

Reports pre-aggregate trips per driver, so a hot key contributes a few rows to the join instead of millions.
Joins that must keep every trip broadcast the dimension if it is small and otherwise salt the hot keys.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import money_total
from kerbline.operators.ranking import top
from kerbline.operators.skew import lookup_join
from kerbline.plans.sizes import fits_broadcast
from kerbline.sources.parquet import read_table
from kerbline.storage.scratch import materialize
from kerbline.trips.rules import is_valid_fare, with_city

log = logging.getLogger(__name__)

HOT_DRIVER_COUNT = 5


def get_reportable_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``driver_id``, ``city`` and ``total_amount`` for trips that qualify for fare reports."""
    valid_trips = trips.where(is_valid_fare()).select(
        "driver_id", "pu_zone_id", "total_amount"
    )
    return with_city(valid_trips, zones).drop("pu_zone_id")


def aggregate_fares_by_city(
    trips: DataFrame, zones: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute ``total_fare`` and ``trips`` per pickup city for trips with a known driver."""
    facts = get_reportable_trips(trips, zones)
    driver_ids = drivers.select("driver_id")
    if fits_broadcast(driver_ids):
        return _aggregate_fares(
            facts.join(F.broadcast(driver_ids), "driver_id", "semi"), "city"
        )
    return _roll_up_totals(
        _aggregate_fares(facts, "driver_id", "city").join(
            driver_ids, "driver_id", "semi"
        ),
        "city",
    )


def aggregate_fares_by_licence(
    trips: DataFrame, zones: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute ``total_fare`` and ``trips`` per licence class, logging the busiest drivers before the join."""
    per_driver = materialize(
        _aggregate_fares(
            get_reportable_trips(trips, zones).where("driver_id IS NOT NULL"),
            "driver_id",
        )
    )
    for row in _get_top_drivers(per_driver, HOT_DRIVER_COUNT).collect():
        log.info(
            "busiest drivers, place %d: id %d with %d trips",
            row.place,
            row.driver_id,
            row.trips,
        )
    return _roll_up_totals(per_driver.join(drivers, "driver_id"), "licence_class")


def _aggregate_fares(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys).agg(
        money_total("total_amount").alias("total_fare"), F.count("*").alias("trips")
    )


def _roll_up_totals(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(
        money_total("total_fare").alias("total_fare"), F.sum("trips").alias("trips")
    )


def _get_top_drivers(per_driver: DataFrame, count: int) -> DataFrame:
    return top(per_driver, count, [F.desc("trips"), "driver_id"])


def fares_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fares and trip counts per pickup city for trips with a valid fare and a known driver."""
    return aggregate_fares_by_city(
        *(
            read_table(spark, data_dir, name)
            for name in ("trips", "zone_lookup", "drivers")
        )
    )


def fares_by_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fares and trip counts per licence class for trips with a valid fare and a pickup city."""
    return aggregate_fares_by_licence(
        *(
            read_table(spark, data_dir, name)
            for name in ("trips", "zone_lookup", "drivers")
        )
    )


def hot_and_tail_fares(
    spark: SparkSession, data_dir: str, count: int = HOT_DRIVER_COUNT
) -> DataFrame:
    """Compare driver counts, trip counts and fares per licence class for the busiest drivers and the long tail."""
    trips = read_table(spark, data_dir, "trips").where("driver_id IS NOT NULL")
    per_driver = materialize(_aggregate_fares(trips, "driver_id"))
    hot_drivers = _get_top_drivers(per_driver, count).select(
        "driver_id", F.lit("hot").alias("key_group")
    )
    return (
        per_driver.join(read_table(spark, data_dir, "drivers"), "driver_id")
        .join(F.broadcast(hot_drivers), "driver_id", "left")
        .fillna({"key_group": "tail"})
        .groupBy("key_group", "licence_class")
        .agg(
            F.count("*").alias("drivers"),
            F.sum("trips").alias("trips"),
            money_total("total_fare").alias("total_fare"),
        )
    )


def trips_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a known driver, enriched with the driver's name, licence class and city."""
    trips = read_table(spark, data_dir, "trips").select(
        "trip_id", "driver_id", "pickup_ts", "total_amount"
    )
    drivers = read_table(spark, data_dir, "drivers").withColumnRenamed(
        "city", "driver_city"
    )
    driver_columns = ["driver_name", "licence_class", "driver_city"]
    return lookup_join(
        trips, drivers.select("driver_id", *driver_columns), ["driver_id"]
    ).select(*trips.columns, *driver_columns)


def trips_without_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched trips that an inner join to ``drivers`` would silently drop, each with a ``reason``.

    A driver is ``pending`` if they appear in ``driver_changes`` but not yet in the dimension table.
    """
    trips = read_table(spark, data_dir, "trips").select(
        "trip_id", "driver_id", "total_amount"
    )
    known_drivers = read_table(spark, data_dir, "drivers").selectExpr(
        "driver_id", "true AS known"
    )
    driver_changes = read_table(spark, data_dir, "driver_changes").selectExpr(
        "driver_id", "false AS known"
    )
    driver_lookup = (
        known_drivers.unionByName(driver_changes)
        .groupBy("driver_id")
        .agg(F.max("known").alias("known"))
    )
    return (
        lookup_join(trips, driver_lookup, ["driver_id"], "left")
        .where("known IS NOT TRUE")
        .selectExpr(
            *trips.columns,
            "CASE WHEN driver_id IS NULL THEN 'null_driver' WHEN NOT known THEN 'pending' ELSE 'unknown' END AS reason",
        )
    )
