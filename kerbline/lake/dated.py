"""Routine operations on tables partitioned by the date column ``dt``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import money_total
from kerbline.sources import catalog
from kerbline.sources.literals import literal_rows
from kerbline.storage import writes
from kerbline.storage.table import Table, folder_value

log = logging.getLogger(__name__)


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add the pickup date as ``dt``."""
    return trips.withColumn("dt", F.col("pickup_ts").cast("date"))


def publish_by_date(trips: DataFrame, path: str) -> Table:
    """Publish the trips as a table partitioned by pickup date, replacing any existing contents."""
    return writes.publish(with_pickup_date(trips), path, ["dt"])


def overwrite_date_partitions(table: Table, corrected_trips: DataFrame) -> None:
    """Overwrite each date partition present in the batch, leaving other partitions untouched."""
    partitions = writes.overwrite_partitions(table, with_pickup_date(corrected_trips))
    log.info("replaced %d days of %s", len(partitions), table.path)


def compute_daily_totals(table: Table) -> DataFrame:
    """Return the row count and total amount for each date."""
    return (
        table.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"), money_total("total_amount").alias("total")
        )
    )


def sync_date_partitions(spark: SparkSession, table_name: str) -> DataFrame:
    """Sync a catalog table's date partitions with storage after external writers have added or removed some.

    Return one row per previous or current date, with its status (added, dropped or kept) and current row count.
    """
    sync_result = catalog.sync_partitions(spark, table_name)
    log.info(
        "%s: %d folders added, %d dropped",
        table_name,
        len(sync_result.added),
        len(sync_result.dropped),
    )
    changes = [
        (value and date.fromisoformat(value), change, 0)
        for change, folders in vars(sync_result).items()
        for value in map(folder_value, folders)
    ]
    row_counts = (
        spark.table(table_name).groupBy("dt").agg(F.count("*").alias("row_count"))
    )
    return (
        literal_rows(spark, changes, "dt date, change string, row_count bigint")
        .unionByName(row_counts, allowMissingColumns=True)
        .groupBy("dt")
        .agg(F.max("change").alias("change"), F.sum("row_count").alias("row_count"))
    )
