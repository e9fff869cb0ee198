"""Updates and inserts from the billing CDC feed into a trips table. Trips are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.cdc.changes import get_current_state, read_changes
from kerbline.functions.numbers import to_money
from kerbline.operators.keyed import upsert
from kerbline.sources.parquet import read_table
from kerbline.storage import writes
from kerbline.storage.buckets import BucketedTable
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table

_CORRECTED_COLUMNS = ["pu_zone_id", "fare_amount"]


def apply_corrections(target: BucketedTable, changes: DataFrame, run_no: int) -> None:
    """Upsert each trip's latest zone and fare, setting ``loaded_run`` to ``run_no`` for inserted trips.

    The affected buckets are rewritten in one pass and published in a single commit.
    """
    corrections = get_current_state(changes).select(
        "trip_id",
        F.lit(None).cast("timestamp_ntz").alias("pickup_ts"),
        "pu_zone_id",
        to_money("fare").alias("fare_amount"),
        F.lit(run_no).alias("loaded_run"),
    )
    target.rewrite(
        changes, lambda df: upsert(df, corrections, ["trip_id"], _CORRECTED_COLUMNS)
    )


def insert_new_trips(target: Table, changes: DataFrame) -> None:
    """Insert missing trips from their earliest snapshot or insert event. Existing rows are never updated."""
    first_seen_df = (
        changes.where(F.col("op").isin("r", "c"))
        .groupBy("trip_id")
        .agg(
            F.min_by("after_row.pu_zone_id", "lsn").alias("pu_zone_id"),
            to_money(F.min_by("after_row.fare", "lsn")).alias("fare_amount"),
        )
    )
    writes.insert_missing(
        target, first_seen_df.withColumn("inserted", F.lit(True)), ["trip_id"]
    )


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all trips as run 1, then upsert corrected zones and fares as run 2, preserving each row's ``loaded_run``."""
    trips = read_table(spark, data_dir, "trips").selectExpr(
        "trip_id", "pickup_ts", *_CORRECTED_COLUMNS, "1 AS loaded_run"
    )
    target = BucketedTable(
        spark, output_folder(spark, out, "corrected"), trips.schema.toDDL(), "trip_id"
    )
    target.load(trips)
    apply_corrections(target, read_changes(spark, data_dir), run_no=2)
    return target.read()


def insert_missing_trips(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all trips, then insert those found only in the billing feed, once each and flagged as ``inserted``."""
    trips = read_table(spark, data_dir, "trips").selectExpr(
        "trip_id", *_CORRECTED_COLUMNS, "false AS inserted"
    )
    target = writes.publish(trips, output_folder(spark, out, "completed"))
    insert_new_trips(target, read_changes(spark, data_dir))
    return target.read()
