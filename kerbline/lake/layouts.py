"""Write the same trips in different physical layouts and collect metrics on the output files."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.operators.partitioning import rebalance_for_write
from kerbline.session import run_concurrently
from kerbline.sources import catalog
from kerbline.sources.inventory import data_files, file_totals
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_folders
from kerbline.storage import files
from kerbline.storage.folders import replacing_folder
from kerbline.storage.scratch import output_folder
from kerbline.trips.raw import normalise_trips

log = logging.getLogger(__name__)

# Readers skip whole row groups using min/max statistics, so sorting only helps when row groups are small.
ROW_GROUP_BYTES = 256 * 1024


@dataclass(frozen=True)
class Layout:
    """A physical table layout, partitioned by ``partition_by`` and sorted within each file by ``sort_by``."""

    name: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


FLAT = Layout("trips_flat")
BY_DATE = Layout("trips_dt", ("dt",))
SORTED = Layout("trips_sorted", ("dt",), ("pu_zone_id",))
BY_ZONE = Layout("trips_zone", ("pu_zone_id",))
BY_DATE_AND_PAYMENT = Layout("trips_dt_payment", ("dt", "payment_type"))

CANDIDATE_LAYOUTS = (FLAT, BY_DATE, SORTED, BY_ZONE)

_METRICS_SCHEMA = """
    layout string, row_count bigint, folders bigint, data_files bigint, total_bytes bigint, week_trips bigint,
    week_avg_total double"""


def publish_layout(
    rows: DataFrame, lake: str, layout: Layout, row_group_bytes: int = ROW_GROUP_BYTES
) -> str:
    """Overwrite the layout's directory under ``lake`` with plain Parquet files and return its path."""
    path = f"{lake}/{layout.name}"
    output_df = rebalance_for_write(rows, layout.partition_by)
    if layout.sort_by:
        # Sort by the partition columns first, or the writer would re-sort by them and lose this ordering.
        output_df = output_df.sortWithinPartitions(
            *layout.partition_by, *layout.sort_by
        )
    with replacing_folder(rows.sparkSession, path) as staging_path:
        output_df.write.partitionBy(*layout.partition_by).option(
            "parquet.block.size", row_group_bytes
        ).parquet(staging_path)
    return path


def write_layout(
    rows: DataFrame, lake: str, layout: Layout, row_group_bytes: int = ROW_GROUP_BYTES
) -> DataFrame:
    """Write the rows with :func:`publish_layout` and return a DataFrame that reads them back."""
    path = publish_layout(rows, lake, layout, row_group_bytes)
    return read_folders(rows.sparkSession, [path], rows.schema, path)


def query_zone_week(trips_df: DataFrame, zone: int, week: Interval) -> DataFrame:
    """Build the layout benchmark query: the trip count and average total amount for one zone and week."""
    filtered_df = trips_df.where(
        (F.col("pu_zone_id") == zone) & week.touches_date("dt")
    )
    return filtered_df.agg(
        F.count("*").alias("week_trips"), F.avg("total_amount").alias("week_avg_total")
    )


def lake_layouts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    layouts: Sequence[Layout] = CANDIDATE_LAYOUTS,
    month: Interval = defaults.MONTH,
    zone: int = defaults.BUSY_ZONE,
    week: Interval = defaults.WEEK,
) -> DataFrame:
    """Write and register the month's trips in each layout, then report file metrics and the zone-week query result.

    Catalog tables are named after their layouts. Without ``out``, both the tables and the files are temporary.
    """
    trips_df = normalise_trips(spark, data_dir, month)
    lake = output_folder(spark, out, "lake")

    def collect_metrics(layout: Layout, path: str, write_seconds: float) -> tuple:
        table_name = layout.name if out else catalog.table_name_for(layout.name, lake)
        result = query_zone_week(
            catalog.register_table(
                spark, table_name, path, trips_df.schema, layout.partition_by
            ),
            zone,
            week,
        ).first()
        if not out:
            catalog.unregister_table(spark, table_name)
        file_stats = file_totals(data_files(spark, [path])).first()
        log.info(
            "%s: %.1f s to write %d files of %s bytes each",
            table_name,
            write_seconds,
            file_stats.data_files,
            file_stats.avg_bytes,
        )
        num_partitions = len(files.find(spark, path, "*=*"))
        return (
            layout.name,
            file_stats.row_count,
            num_partitions,
            file_stats.data_files,
            file_stats.total_bytes,
            *result,
        )

    # Run the writes sequentially so that resource contention does not distort their timings.
    metric_collectors = []
    for layout in layouts:
        start_time = time.perf_counter()
        path = publish_layout(trips_df, lake, layout)
        metric_collectors.append(
            partial(collect_metrics, layout, path, time.perf_counter() - start_time)
        )
    return literal_rows(
        spark, run_concurrently(spark, *metric_collectors), _METRICS_SCHEMA
    )


def two_level_layout(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    month: Interval = defaults.MONTH,
) -> DataFrame:
    """Write the month's trips partitioned by date and payment type, and report row and file counts per partition."""
    trips_df = normalise_trips(spark, data_dir, month)
    written_df = write_layout(
        trips_df, output_folder(spark, out, "lake"), BY_DATE_AND_PAYMENT
    )
    return (
        written_df.withColumn("file", F.col("_metadata.file_name"))
        .groupBy(*BY_DATE_AND_PAYMENT.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_amount").alias("total"),
            F.count_distinct("file").alias("data_files"),
        )
    )
