import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.functions.time import Interval
from kerbline.session import settings
from kerbline.sources import catalog, jdbc
from kerbline.sources.inventory import input_table_sizes, inventory
from tests.support import assert_rows_equal, at, list_parquet_files


def test_jdbc_predicates_cover_interval_without_overlap():
    assert jdbc.slice_predicates(
        "ts", Interval(at("08:00"), at("09:00")), timedelta(minutes=40)
    ) == [
        "ts >= TIMESTAMP '2024-01-15 08:00:00' AND ts < TIMESTAMP '2024-01-15 08:40:00'",
        "ts >= TIMESTAMP '2024-01-15 08:40:00' AND ts < TIMESTAMP '2024-01-15 09:00:00'",
    ]
    with pytest.raises(ValueError, match="plain column name"):
        jdbc.slice_predicates("ts OR true", Interval.hour(at("08:00")))


def test_sync_partitions_detects_external_changes_and_is_idempotent(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "id % 3 AS part")
    table_name = catalog.table_name_for("shared", str(tmp_path))
    df.where("part < 2").write.mode("append").partitionBy("part").parquet(str(tmp_path))
    assert (
        catalog.register_table(
            spark, table_name, str(tmp_path), df.schema, ["part"]
        ).count()
        == 4
    )
    df.where("part = 2").write.mode("append").partitionBy("part").parquet(str(tmp_path))
    shutil.rmtree(tmp_path / "part=0")

    assert catalog.sync_partitions(spark, table_name) == catalog.PartitionSync(
        ["part=2"], ["part=0"], ["part=1"]
    )
    assert catalog.sync_partitions(spark, table_name) == catalog.PartitionSync(
        [], [], ["part=1", "part=2"]
    )
    assert_rows_equal(spark.table(table_name), [(1, 1), (2, 2), (4, 1), (5, 2)])
    catalog.unregister_table(spark, table_name)
    assert list_parquet_files(tmp_path) and not spark.catalog.tableExists(table_name)


def test_inventory_matches_files_on_disk(spark, tmp_path):
    lake_dir = tmp_path / "the lake+1"
    spark.range(10, numPartitions=2).selectExpr(
        "id", "id % 2 AS part"
    ).write.partitionBy("part").parquet(f"{lake_dir}/a")
    spark.range(0).selectExpr("string(id) AS other").write.parquet(f"{lake_dir}/empty")
    (lake_dir / "a" / "part=0" / ".hidden").write_text("not data")

    def get_file_stats(directory: Path) -> tuple:
        sizes = [file.stat().st_size for file in list_parquet_files(directory)]
        return len(sizes), sum(sizes), sum(sizes) // len(sizes)

    expected = [
        ("a", partition, 5, *get_file_stats(lake_dir / "a" / partition))
        for partition in ("part=0", "part=1")
    ]
    assert_rows_equal(
        inventory(spark, str(lake_dir)),
        [*expected, ("empty", "", 0, *get_file_stats(lake_dir / "empty"))],
    )


def test_input_table_sizes_match_parquet_footers(spark, data_dir):
    table_files = Path(data_dir).glob("*.parquet")
    expected = [
        (file.stem, pq.read_metadata(file).num_rows, file.stat().st_size)
        for file in table_files
    ]
    assert_rows_equal(
        input_table_sizes(spark, data_dir).select(
            "table_name", "row_count", "total_bytes"
        ),
        expected,
    )
