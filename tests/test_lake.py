from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.lake import compaction, dated, sql
from kerbline.lake.filter_usage import analyse_filter_usage, recommend_layout
from kerbline.lake.layouts import (
    BY_DATE,
    CANDIDATE_LAYOUTS,
    SORTED,
    lake_layouts,
    two_level_layout,
    write_layout,
)
from kerbline.lake.scans import (
    profile_queries,
    layout_scan_report,
    raw_column_bytes_read,
    sort_order_scan_report,
)
from kerbline.lake.sorted_table import check_sort_order, write_sorted_lake
from kerbline.lake.upkeep import run_maintenance_drill
from kerbline.operators import partitioning
from kerbline.plans.executed import scan_summary
from kerbline.session import settings
from kerbline.sources import catalog
from kerbline.sources.inventory import inventory
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.storage import files
from kerbline.storage.keyed_table import KeyedTable
from kerbline.trips.sql import ZONE_TRIPS_ON_DAY
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    query_duckdb,
    collect_sorted_rows,
    get_sample_data_dir,
)


def test_layout_report_has_correct_row_counts_and_file_stats(spark, data_dir, tmp_path):
    report = lake_layouts(spark, data_dir, out=str(tmp_path))
    assert_matches_sql(
        report.drop("data_files", "total_bytes"), data_dir, sql.ROWS_PER_LAYOUT
    )
    for row in report.collect():
        file_sizes = [
            file.stat().st_size for file in list_parquet_files(tmp_path / row.layout)
        ]
        assert (row.data_files, row.total_bytes) == (len(file_sizes), sum(file_sizes))
        assert spark.table(row.layout).count() == row.row_count
        catalog.unregister_table(spark, row.layout)


def test_two_level_layout_matches_sql(spark, data_dir, tmp_path):
    report = two_level_layout(spark, data_dir, out=str(tmp_path))
    assert_matches_sql(
        report.drop("data_files"), data_dir, sql.ROWS_PER_DATE_AND_PAYMENT
    )
    assert sum(row.data_files for row in report.collect()) == len(
        list_parquet_files(tmp_path)
    )


def test_write_sorted_lake_sorts_within_files_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    total_rows = sum(
        day.row_count
        for day in write_sorted_lake(spark, data_dir, out=str(tmp_path)).collect()
    )
    monkeypatch.setattr(files, "_made_here", set())
    assert_matches_sql(
        write_sorted_lake(spark, data_dir, out=str(tmp_path)),
        data_dir,
        sql.WRITE_SORTED_LAKE,
    )
    assert spark.read.parquet(f"{tmp_path}/{SORTED.name}").count() == total_rows
    assert (
        sum(entry.row_count for entry in inventory(spark, str(tmp_path)).collect())
        == total_rows
    )
    for file in list_parquet_files(tmp_path):
        zones = list(zip(pq.ParquetFile(file).read(["pu_zone_id"])[0].to_pylist()))
        assert zones == collect_sorted_rows(zones)


def test_write_layout_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / BY_DATE.name).mkdir()
    (tmp_path / BY_DATE.name / "notes.txt").touch()
    with pytest.raises(ValueError, match="not the output of an earlier run"):
        write_layout(
            spark.range(1).selectExpr("id", "DATE '2024-01-08' AS dt"),
            str(tmp_path),
            BY_DATE,
        )


def test_large_write_splits_skewed_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_TASK_BYTES", 0)
    df = spark.range(90_000).selectExpr(
        "xxhash64(id) AS bulk", "DATE '2024-01-08' + int(id % 100 = 0) AS dt"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}):
        assert write_layout(df, str(tmp_path), BY_DATE).count() == 90_000
    skewed_day_files, small_day_files = (
        len(list_parquet_files(tmp_path / BY_DATE.name / f"dt=2024-01-0{day}"))
        for day in (8, 9)
    )
    assert skewed_day_files > 1 and small_day_files == 1


def test_check_sort_order_counts_out_of_order_rows(spark, tmp_path):
    zones_by_date = {
        date(2024, 1, 8): [None, 1, 1, 2],
        date(2024, 1, 9): [1, 2, 1, 3, None],
    }
    rows = [(zone, 1.0, day) for day, zones in zones_by_date.items() for zone in zones]
    df = literal_rows(
        spark, rows, "pu_zone_id bigint, total_amount double, dt date"
    ).coalesce(1)
    report, is_sorted = check_sort_order(write_layout(df, str(tmp_path), BY_DATE))
    assert not is_sorted
    assert_rows_equal(
        report.select("dt", "out_of_order"), zip(zones_by_date, [0, 2], strict=True)
    )


def test_sorting_enables_row_group_skipping_for_zone_filter(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "xxhash64(id) AS bulk", "id % 250 AS pu_zone_id", "DATE '2024-01-08' AS dt"
    )
    tables = {
        layout.name: write_layout(df, str(tmp_path), layout)
        for layout in (BY_DATE, SORTED)
    }
    queries = {
        name: table.where("pu_zone_id = 132").agg(F.count("bulk"))
        for name, table in tables.items()
    }
    profiles = profile_queries(spark, queries)
    assert [profile.row[0] for profile in profiles.values()] == [1200, 1200]
    assert (
        scan_summary(queries[SORTED.name]).rows
        < scan_summary(queries[BY_DATE.name]).rows / 5
    )
    assert 0 < profiles[SORTED.name].bytes_read < profiles[BY_DATE.name].bytes_read / 3
    for file in list_parquet_files(tmp_path):
        assert (
            128 << 10 < pq.read_metadata(file).row_group(0).total_byte_size < 384 << 10
        )


def test_scan_report_shows_partition_pruning_per_layout(spark, data_dir):
    report = {row.layout: row for row in layout_scan_report(spark, data_dir).collect()}
    assert len({row.week_trips for row in report.values()}) == 1
    assert [report[layout.name].folders_read for layout in CANDIDATE_LAYOUTS] == [
        0,
        7,
        7,
        1,
    ]
    assert report["trips_flat"].file_bytes == report["trips_flat"].table_bytes
    assert report["trips_dt"].file_bytes < report["trips_dt"].table_bytes / 3


def test_bytes_read_increases_with_each_projected_column(spark):
    data_dir = get_sample_data_dir("sf0.1")
    report = raw_column_bytes_read(spark, data_dir)
    assert_matches_sql(
        report.select("question", "trips", "avg_fare"), data_dir, sql.RAW_FILE_ANSWERS
    )
    no_columns, one_column, two_columns = report.collect()
    assert (
        0
        < no_columns.bytes_read
        < one_column.bytes_read
        < two_columns.bytes_read
        < two_columns.file_bytes / 2
    )


def test_data_skipping_depends_on_sort_order_and_predicate_pushdown(spark, data_dir):
    report = sort_order_scan_report(spark, data_dir, row_group_bytes=4096).collect()
    assert {row.trips for row in report} == {
        dict(query_duckdb(data_dir, ZONE_TRIPS_ON_DAY))[132]
    }
    rows_read = {(row.sort_order, row.day_filter): row.rows_read for row in report}
    assert (
        rows_read["by_zone_and_date", "range"]
        < rows_read["by_zone_and_date", "function"]
        < rows_read["by_payment_type", "range"]
    )


def test_overwrite_date_partitions_is_idempotent(spark, data_dir, tmp_path):
    trips = read_table(spark, data_dir, "trips")
    table = dated.publish_by_date(trips, str(tmp_path))
    date_filter = "date(pickup_ts) = '2024-01-08'"
    for _ in range(2):
        dated.overwrite_date_partitions(
            table, trips.where(f"{date_filter} AND total_amount > 30")
        )
    assert_rows_equal(
        table.read().drop("dt"),
        trips.where(f"NOT {date_filter} OR total_amount > 30").collect(),
    )


def test_compaction_rejects_keyed_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="folded"):
        compaction.compact(
            KeyedTable(spark, str(tmp_path), "id int, lsn int", ["id"], ["lsn"]).table
        )


# Synthetic analyst queries.
LOGGED_QUERIES = [
    "SELECT fare FROM trips WHERE zone = 1 AND day >= '2024-01-08'",
    'select * from lake.Trips t where t."zone" in (1, 2) order by fare',
    "SELECT zone FROM trips WHERE year(day) = 2024 AND note = 'fare > 1' -- AND fare > 1",
    "SELECT zone, count(*) FROM trips GROUP BY zone",
    "SELECT * FROM old_trips WHERE fare > 1",
    None,
]


def test_filter_usage_counts_only_filters_on_target_table(spark):
    usage = analyse_filter_usage(
        literal_rows(spark, zip(LOGGED_QUERIES), "query_text string"),
        "trips",
        ["zone", "day", "fare"],
    )
    assert usage.columns == [
        "column_name",
        "queries",
        "equality",
        "range",
        "inside_function",
        "share",
    ]
    assert_rows_equal(
        usage,
        [
            ("zone", 2, 2, 0, 0, 0.5),
            ("day", 2, 0, 1, 1, 0.5),
            ("fare", 0, 0, 0, 0, 0.0),
        ],
    )


def test_recommends_partitioning_on_low_cardinality_and_sorting_on_high_cardinality(
    spark,
):
    df = spark.range(9000).selectExpr(
        "id AS zone", "DATE '2024-01-01' + int(id % 30) AS day", "id % 40 AS fare"
    )
    report = recommend_layout(
        literal_rows(spark, zip(LOGGED_QUERIES), "query_text string"), df, "trips"
    )
    assert_rows_equal(
        report.select("column_name", "advice"),
        [("day", "partition"), ("zone", "sort"), ("fare", "none")],
    )
