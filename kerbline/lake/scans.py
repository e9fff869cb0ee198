"""Measure how much of a table a query reads, using its scan metrics."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.time import Interval
from kerbline.lake.dated import with_pickup_date
from kerbline.lake.layouts import (
    CANDIDATE_LAYOUTS,
    ROW_GROUP_BYTES,
    Layout,
    write_layout,
    query_zone_week,
)
from kerbline.plans.executed import scan_summary
from kerbline.plans.sizes import input_bytes
from kerbline.plans.tasks import TaskLog
from kerbline.session import settings, run_concurrently
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.storage.scratch import output_folder
from kerbline.trips.raw import normalise_trips

log = logging.getLogger(__name__)

# A sort order acts like an index. Compare no sort, a sort on an unrelated column and a sort on the filter columns.
SORT_ORDERS = (
    Layout("unsorted"),
    Layout("by_payment_type", sort_by=("payment_type",)),
    Layout("by_zone_and_date", sort_by=("pu_zone_id", "dt")),
)

_LAYOUT_REPORT_SCHEMA = """
    layout string, folders_read bigint, files_read bigint, file_bytes bigint, rows_read bigint, table_bytes bigint,
    week_trips bigint, week_avg_total double, seconds double, bytes_read bigint"""
_COLUMN_REPORT_SCHEMA = "question string, trips bigint, avg_fare double, file_bytes bigint, bytes_read bigint"
_SORT_ORDER_REPORT_SCHEMA = (
    "sort_order string, day_filter string, rows_read bigint, trips bigint"
)

# Vectored reads run on separate threads, so Spark omits their bytes from the task's input metrics.
_READ_METRICS_CONF = {"parquet.hadoop.vectored.io.enabled": False}


@dataclass(frozen=True)
class QueryResult:
    """A query's single result row, elapsed time and bytes read from storage, including metadata."""

    row: Row
    seconds: float
    bytes_read: int


def profile_queries(
    spark: SparkSession, queries: Mapping[str, DataFrame]
) -> dict[str, QueryResult]:
    """Run the named queries sequentially and return the result, elapsed time and bytes read for each."""
    timed_results = {}
    with settings(spark, _READ_METRICS_CONF), TaskLog(spark) as task_log:
        for name, query in queries.items():
            start_time = time.perf_counter()
            with task_log.labelled(name):
                timed_results[name] = *query.collect(), time.perf_counter() - start_time
    bytes_by_query = dict(
        task_log.tasks().groupBy("label").agg(F.sum("bytes_read")).collect()
    )
    return {
        name: QueryResult(*timed_results[name], bytes_by_query.get(name, 0))
        for name in queries
    }


def _materialise_layouts(
    df: DataFrame, lake: str, layouts: Sequence[Layout], row_group_bytes: int
) -> dict[str, DataFrame]:
    """Write ``df`` in each layout and return DataFrames that read the output, keyed by layout name."""
    writers = (
        partial(write_layout, df, lake, layout, row_group_bytes) for layout in layouts
    )
    tables = run_concurrently(df.sparkSession, *writers)
    return {layout.name: table for layout, table in zip(layouts, tables, strict=True)}


def layout_scan_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    layouts: Sequence[Layout] = CANDIDATE_LAYOUTS,
    month: Interval = defaults.MONTH,
    zone: int = defaults.BUSY_ZONE,
    week: Interval = defaults.WEEK,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Report the partitions, files, bytes and rows scanned by the zone-week query for each layout.

    Partition pruning reduces ``files_read`` and ``file_bytes``, the total size of the opened files.
    Row-group skipping within those files reduces ``rows_read`` and ``bytes_read``.
    """
    trips_df = normalise_trips(spark, data_dir, month)
    lake = output_folder(spark, out, "lake")
    tables = _materialise_layouts(trips_df, lake, layouts, row_group_bytes)
    queries = {name: query_zone_week(df, zone, week) for name, df in tables.items()}
    report = []
    for name, result in profile_queries(spark, queries).items():
        scan_metrics = astuple(scan_summary(queries[name]))
        report.append(
            (
                name,
                *scan_metrics,
                input_bytes(tables[name]),
                *result.row,
                result.seconds,
                result.bytes_read,
            )
        )
    return literal_rows(spark, report, _LAYOUT_REPORT_SCHEMA)


def raw_column_bytes_read(
    spark: SparkSession, data_dir: str, zone: int = defaults.BUSY_ZONE
) -> DataFrame:
    """Report the bytes read by queries that reference zero, one and two columns of the raw trip file."""
    raw_df = read_table(spark, data_dir, "trips_raw")
    trip_count = F.count("*")
    zone_df = raw_df.where(F.col("pulocationid") == zone)
    null_fare = F.lit(None).cast("double")
    queries = {
        "all_count": raw_df.agg(trip_count, null_fare),
        "zone_count": zone_df.agg(trip_count, null_fare),
        "zone_fares": zone_df.agg(trip_count, F.avg("total_amount")),
    }
    results = profile_queries(spark, queries)
    ratio = results["zone_fares"].bytes_read / max(1, results["zone_count"].bytes_read)
    log.info(
        "averaging the zone's fares reads %.2f times the bytes that counting its trips does",
        ratio,
    )
    report = [
        (name, *result.row, input_bytes(raw_df), result.bytes_read)
        for name, result in results.items()
    ]
    return literal_rows(spark, report, _COLUMN_REPORT_SCHEMA)


def sort_order_scan_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    zone: int = defaults.BUSY_ZONE,
    day: Interval = defaults.MONDAY,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Report the rows scanned to count one zone's trips on one day, by sort order and date predicate type.

    The ``range`` predicate on the date column is pushed down to Parquet statistics. The ``function`` predicate
    returns the same result but cannot be pushed down, so it gains nothing from sorting by date.
    """
    trips_df = with_pickup_date(read_table(spark, data_dir, "trips"))
    lake = output_folder(spark, out, "lake")
    derived_date = F.make_date(F.year("dt"), F.month("dt"), F.day("dt"))
    day_filters = {
        "range": day.touches_date("dt"),
        "function": day.touches_date(derived_date),
    }
    report = []
    for name, df in _materialise_layouts(
        trips_df, lake, SORT_ORDERS, row_group_bytes
    ).items():
        for filter_type, day_filter in day_filters.items():
            query = df.where((F.col("pu_zone_id") == zone) & day_filter).agg(
                F.count("*")
            )
            (result,) = query.collect()
            report.append((name, filter_type, scan_summary(query).rows, *result))
    return literal_rows(spark, report, _SORT_ORDER_REPORT_SCHEMA)
