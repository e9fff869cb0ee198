"""Data quality checks that validate the raw trip file against the assumptions of the load jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.operators.checks import count_failures
from kerbline.operators.skew import HotKeys, lookup_join
from kerbline.sources.parquet import read_table
from kerbline.trips.rules import is_valid_fare

NATURAL_KEY = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
]


def check_quality(raw_df: DataFrame, zones: DataFrame, month: Interval) -> DataFrame:
    """Return the failure count and pass/fail result for each check, computed in a single scan.

    The duplicate check already needs the distinct rows, so the other checks run on those, weighted by ``copies``.
    """
    distinct_df = raw_df.groupBy(*raw_df.columns).agg(F.count("*").alias("copies"))
    for zone_column in ("pulocationid", "dolocationid"):
        distinct_df = lookup_join(
            distinct_df,
            zones.selectExpr(
                f"locationid AS {zone_column}", f"true AS {zone_column}_known"
            ),
            [zone_column],
            "left",
        )
    failure_conditions = {
        "null_time": F.expr(
            "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL"
        ),
        "null_zone": F.expr("pulocationid IS NULL OR dolocationid IS NULL"),
        "unknown_zone": F.expr(
            "pulocationid IS NOT NULL AND pulocationid_known IS NULL"
            " OR dolocationid IS NOT NULL AND dolocationid_known IS NULL"
        ),
        "outside_month": ~month.contains("tpep_pickup_datetime"),
        "fare_out_of_band": ~is_valid_fare().eqNullSafe(True),
    }
    failures = {
        check: F.when(condition, F.col("copies"))
        for check, condition in failure_conditions.items()
    }
    return count_failures(
        distinct_df, {**failures, "repeated_row": F.col("copies") - 1}
    )


def find_duplicate_trips(raw_df: DataFrame) -> DataFrame:
    """Return duplicate natural keys with their row count (``copies``) and distinct row count (``variants``).

    Nearly all keys are unique, so map-side aggregation would not reduce the shuffle. Rows are shuffled once and
    sorted instead. Only hot keys, which are too large for a single task, use aggregation.
    """
    hot_keys = HotKeys.find(raw_df, NATURAL_KEY)
    if not hot_keys:
        return _find_duplicates_by_sorting(raw_df)
    is_hot = hot_keys.salts(NATURAL_KEY) > 1
    return _find_duplicates_by_sorting(raw_df.where(~is_hot)).unionByName(
        _find_duplicates_by_grouping(raw_df.where(is_hot))
    )


def _find_duplicates_by_sorting(raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys with window functions, using one shuffle.

    On the last row of each key, ``row_number`` is the row count and ``dense_rank`` is the distinct row count.
    """
    # Sorting is fastest with a high-cardinality leading column, so put the low-cardinality vendor ID last.
    vendor_column, *time_and_zone_columns = NATURAL_KEY
    non_key_columns = [name for name in raw_df.columns if name not in NATURAL_KEY]
    key_window = Window.partitionBy(*time_and_zone_columns, vendor_column).orderBy(
        *(non_key_columns or NATURAL_KEY)
    )
    ranked_df = raw_df.select(
        *NATURAL_KEY,
        F.row_number().over(key_window).cast("bigint").alias("copies"),
        F.dense_rank().over(key_window).cast("bigint").alias("variants"),
        F.lead(F.lit(False), default=True).over(key_window).alias("is_last"),
    )
    return ranked_df.where("is_last AND copies > 1").drop("is_last")


def _find_duplicates_by_grouping(raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys with a two-stage aggregation.

    This takes two shuffles, but combines exact duplicates map-side and spreads a key's distinct rows across tasks.
    """
    distinct_df = raw_df.groupBy(*raw_df.columns).agg(F.count("*").alias("copies"))
    return (
        distinct_df.groupBy(*NATURAL_KEY)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        .where("copies > 1")
    )


def trip_quality_checks(
    spark: SparkSession, data_dir: str, month: Interval = defaults.MONTH
) -> DataFrame:
    """Check the raw trip file for nulls, unknown zones, out-of-range dates and totals, and duplicate rows."""
    return check_quality(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "zone_lookup"),
        month,
    )


def repeated_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in the raw file, matching on vendor, timestamps and zones."""
    return find_duplicate_trips(read_table(spark, data_dir, "trips_raw"))
