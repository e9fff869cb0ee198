"""Write trips partitioned by date and sorted by zone within each file, then validate the sort order of the output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.lake.layouts import SORTED, write_layout
from kerbline.operators.checks import DataQualityError
from kerbline.storage.scratch import Checkpoint, output_folder
from kerbline.trips.raw import normalise_trips


def check_sort_order(scan_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return per-date statistics, including an ``out_of_order`` row count, and whether all files are sorted by zone.

    A file is sorted if and only if each zone's first row comes after the previous zone's last row. Checking this
    needs only one aggregate row per file and zone. Row-level comparison runs only for dates that fail the check.
    """
    indexed_df = scan_df.withColumns(
        {"file": F.col("_metadata.file_name"), "position": F.col("_metadata.row_index")}
    )
    zone_ranges_df = indexed_df.groupBy("dt", "file", "pu_zone_id").agg(
        F.count("*").alias("rows"),
        F.sum("total_amount").alias("total"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    overlaps = F.col("first") < F.lag("last").over(
        Window.partitionBy("dt", "file").orderBy("pu_zone_id")
    )
    daily_stats = Checkpoint(
        zone_ranges_df.withColumn("overlaps", overlaps)
        .groupBy("dt")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("pu_zone_id").alias("min_zone"),
            F.max("pu_zone_id").alias("max_zone"),
            F.sum("total").alias("total"),
            F.bool_or("overlaps").alias("unsorted"),
        ),
        unsorted=F.collect_set(F.when(F.col("unsorted"), F.col("dt"))),
    )
    stats_df = daily_stats.rows.drop("unsorted")
    unsorted_dates = daily_stats.metrics["unsorted"]
    if not unsorted_dates:
        return stats_df.withColumn("out_of_order", F.lit(0).cast("bigint")), True
    out_of_order_df = _count_out_of_order_rows(
        indexed_df.where(F.col("dt").isin(unsorted_dates))
    )
    return (
        stats_df.join(out_of_order_df, "dt", "left").fillna({"out_of_order": 0}),
        False,
    )


def _count_out_of_order_rows(df: DataFrame) -> DataFrame:
    sort_key = F.struct("pu_zone_id")
    is_out_of_order = sort_key < F.lag(sort_key).over(
        Window.partitionBy("dt", "file").orderBy("position")
    )
    return (
        df.withColumn("descends", is_out_of_order)
        .groupBy("dt")
        .agg(F.count_if("descends").alias("out_of_order"))
    )


def write_sorted_lake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    month: Interval = defaults.MONTH,
) -> DataFrame:
    """Write the month's trips partitioned by date, sorting each file by zone so that zone filters skip most data."""
    lake = output_folder(spark, out, "lake")
    report, is_sorted = check_sort_order(
        write_layout(normalise_trips(spark, data_dir, month), lake, SORTED)
    )
    if not is_sorted:
        raise DataQualityError(
            f"files under {lake} are not in zone order: {report.where('out_of_order > 0').take(3)}"
        )
    return report
