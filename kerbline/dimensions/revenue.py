"""Revenue by driver city, and reports showing how incorrect dimension joins distort it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.dimensions import type2
from kerbline.dimensions.drivers import (
    KEY,
    TRACKED_COLUMNS,
    build_driver_versions,
    read_records,
)
from kerbline.functions.numbers import MONEY_TOTAL, money_total, total
from kerbline.functions.time import moment
from kerbline.operators.as_of import as_of_join, with_versions
from kerbline.operators.checks import check_result
from kerbline.operators.skew import lookup_join
from kerbline.session import run_concurrently
from kerbline.sources.parquet import read_table
from kerbline.storage.scratch import materialize


def join_as_of_pickup(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each trip to the version valid at pickup. A pickup exactly on a version boundary matches the new version."""
    return as_of_join(trips, dimension, KEY, "pickup_ts", "valid_from")


def attribute_revenue(trips: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Aggregate ``trips`` and ``revenue`` by driver and by city in each named dimension, in one pass over the trips.

    ``<name>_earned`` is the version valid at pickup and ``<name>_current`` is the driver's current version. Each is a
    struct containing ``city``, or null if no version matches, which distinguishes a missing version from a null city.
    """
    history = {
        f"{name}_earned": dimension.select(KEY, "valid_from", "city")
        for name, dimension in dimensions.items()
    }
    totals = (
        with_versions(
            trips.select(KEY, "pickup_ts", "total_amount"),
            KEY,
            "pickup_ts",
            "valid_from",
            **history,
        )
        .withColumns({name: F.col(name).dropFields("valid_from") for name in history})
        .groupBy(KEY, *history)
        .agg(F.count("*").alias("trips"), money_total("total_amount").alias("revenue"))
    )
    for name, dimension in dimensions.items():
        current = dimension.where("is_current").select(
            KEY, F.struct("city").alias(f"{name}_current")
        )
        totals = totals.join(current, KEY, "left")
    return totals


def _attribution_method(version_col: str, **labels: str) -> Column:
    """Build an attribution method struct from a version column of :func:`attribute_revenue` and its labels."""
    return F.struct(
        F.col(version_col).alias("version"),
        *(F.lit(label).alias(name) for name, label in labels.items()),
    )


def _explode_by_method(attributed: DataFrame, *methods: Column) -> DataFrame:
    """Explode to one row per attribution method with a matching version, adding the method's labels and ``city``."""
    exploded = attributed.select("trips", "revenue", F.inline(F.array(*methods)))
    return exploded.where("version IS NOT NULL").withColumn(
        "city", F.col("version.city")
    )


def _aggregate_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), money_total("revenue").alias("revenue")
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the trips and the driver dimension, materialising the dimension to avoid recomputing it."""
    trips = read_table(spark, data_dir, "trips").select(
        "trip_id", KEY, "pickup_ts", "total_amount"
    )
    return trips, materialize(
        build_driver_versions(read_records(spark, data_dir)).drop("phone")
    )


def trips_as_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its driver's city and licence class as of pickup."""
    trips, dimension = _load_inputs(spark, data_dir)
    return join_as_of_pickup(
        trips, dimension.select(KEY, "valid_from", *TRACKED_COLUMNS)
    )


def revenue_by_city_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per city from a point-in-time join with the misleading result of a current-version join."""
    trips, dimension = _load_inputs(spark, data_dir)
    methods = _attribution_method(
        "city_earned", method="historical (correct)"
    ), _attribution_method("city_current", method="naive current-row")
    return _aggregate_totals(
        _explode_by_method(attribute_revenue(trips, city=dimension), *methods),
        "method",
        "city",
    )


def revenue_moved_between_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue that a current-version join attributes to a city other than where it was earned."""
    trips, dimension = _load_inputs(spark, data_dir)
    misattributed = attribute_revenue(trips, city=dimension).where(
        "city_earned != city_current"
    )
    return _aggregate_totals(
        misattributed,
        F.expr("city_earned.city AS earned_city"),
        F.expr("city_current.city AS reported_city"),
    )


def boundary_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips exactly on a version boundary, which ``BETWEEN valid_from AND valid_to`` would double-count."""
    trips, dimension = _load_inputs(spark, data_dir)
    changes = type2.with_previous_version(dimension, KEY, ["city"], "old").where(
        "old IS NOT NULL"
    )
    boundaries = changes.selectExpr(
        KEY, "valid_from AS pickup_ts", "old.city AS old_city", "city AS new_city"
    )
    return lookup_join(trips, boundaries, [KEY, "pickup_ts"]).select(
        *trips.columns, "old_city", "new_city"
    )


def reconcile_period(
    trips: DataFrame, dimension_at_close: DataFrame, dimension_now: DataFrame
) -> DataFrame:
    """Check that a closed period's revenue per method and city matches across two snapshots of the dimension."""
    attributed = _explode_by_method(
        attribute_revenue(trips, at_close=dimension_at_close, now=dimension_now),
        _attribution_method("at_close_earned", method="historical", state="at_close"),
        _attribution_method("now_earned", method="historical", state="now"),
        _attribution_method("at_close_current", method="current", state="at_close"),
        _attribution_method("now_current", method="current", state="now"),
    )

    def sum_revenue(state: str) -> Column:
        return (
            total(F.when(F.col("state") == state, F.col("revenue")))
            .cast(MONEY_TOTAL)
            .alias(f"revenue_{state}")
        )

    comparison = attributed.groupBy("method", "city").agg(
        sum_revenue("at_close"), sum_revenue("now")
    )
    return comparison.select(
        "*", check_result(F.expr("revenue_at_close = revenue_now"))
    )


def closed_period_check(
    spark: SparkSession, data_dir: str, close: datetime = defaults.PERIOD_CLOSE
) -> DataFrame:
    """Check that revenue per city before ``close`` is unaffected by later dimension changes."""
    trips = read_table(spark, data_dir, "trips")
    records = read_records(spark, data_dir)
    dimension_at_close, dimension_now = run_concurrently(
        spark,
        lambda: materialize(
            build_driver_versions(records.where(F.col("valid_from") < moment(close)))
        ),
        lambda: materialize(build_driver_versions(records)),
    )
    return reconcile_period(
        trips.where(F.col("pickup_ts") < moment(close)),
        dimension_at_close,
        dimension_now,
    )
