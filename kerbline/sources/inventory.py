"""Data lake inventory: file counts, sizes and row counts, computed in Spark without collecting file listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.numbers import total
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import limit_listing_parallelism
from kerbline.storage import files
from kerbline.storage.table import Table

_FILES_SCHEMA = "file string, bytes bigint, row_count bigint"
_FOLDERS_SCHEMA = (
    "folder_key string, partition string, data_files bigint, total_bytes bigint"
)
_TABLE_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, _write string, _part bigint"


def data_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return ``file``, ``bytes`` and ``row_count`` for each Parquet file under the given directories.

    No data columns are read, so row counts come from the footers and the files need not share a schema. Marker,
    checksum and hidden files are excluded. Files with zero rows are included.
    """
    if not folders:
        return literal_rows(spark, [], _FILES_SCHEMA)
    patterns = [files.literal_pattern(folder) for folder in folders]
    with limit_listing_parallelism(spark):
        parquet_df = (
            spark.read.schema("_none int")
            .option("recursiveFileLookup", True)
            .parquet(*patterns)
        )
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(patterns)
        )
    file_path = F.col("_metadata.file_path").alias("file")
    return (
        files_df.select(file_path, "length")
        .unionByName(
            parquet_df.select(file_path).groupBy("file").count(),
            allowMissingColumns=True,
        )
        .groupBy("file")
        .agg(F.max("length").alias("bytes"), total("count").alias("row_count"))
        .withColumn("file", F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))))
    )


def file_totals(files_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a :func:`data_files` listing into row counts, file counts and sizes, optionally grouped by ``keys``."""
    return files_df.groupBy(*keys).agg(
        total("row_count").alias("row_count"),
        F.count("*").alias("data_files"),
        total("bytes").alias("total_bytes"),
        F.expr("sum(bytes) div nullif(count(*), 0)").alias("avg_bytes"),
    )


def inventory(spark: SparkSession, prefix: str) -> DataFrame:
    """Return totals per table and directory under a prefix, using only file metadata.

    The first path segment is the table name. A falling ``avg_bytes`` is an early sign of a small-file problem.
    """
    return file_totals(_files_by_table(spark, prefix), "table_name", "folder")


def input_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per table in ``data_dir``, as a footer-only sanity check of incoming data."""
    files_df = _files_by_table(
        spark, data_dir, files.find(spark, data_dir, "*.parquet")
    )
    return file_totals(
        files_df.withColumn(
            "table_name", F.substring_index("table_name", ".parquet", 1)
        ),
        "table_name",
    )


def _files_by_table(
    spark: SparkSession, prefix: str, tables: Sequence[str] = ("",)
) -> DataFrame:
    root = files.qualify_path(spark, prefix).rstrip("/")
    depth = len([segment for segment in root.split("/") if segment])
    segments = F.array_remove(F.split("file", "/"), "")
    folders = F.slice(
        segments, depth + 2, F.greatest(F.size(segments) - depth - 2, F.lit(0))
    )
    files_df = data_files(spark, [f"{root}/{table}" for table in tables])
    return files_df.withColumns(
        {"table_name": F.get(segments, depth), "folder": F.array_join(folders, "/")}
    )


def table_files(table: Table, snapshot_id: int | None = None) -> DataFrame:
    """List the data files referenced by a snapshot of a versioned table."""
    return data_files(
        table.spark, [table.location(folder) for folder in table.folders(snapshot_id)]
    )


def folder_sizes(table: Table) -> DataFrame:
    """Return ``partition``, ``data_files`` and ``total_bytes`` per ``folder_key`` without opening any data files."""
    patterns = [
        files.literal_pattern(table.location(folder)) for folder in table.folders()
    ]
    if not patterns:
        return literal_rows(table.spark, [], _FOLDERS_SCHEMA)
    schema = StructType(
        [
            *StructType.fromDDL(_TABLE_FILES_SCHEMA),
            *(table.schema[name] for name in table.partition_by),
        ]
    )
    with limit_listing_parallelism(table.spark):
        files_df = table.spark.read.load(
            patterns, "binaryFile", schema, basePath=table.location("")
        )
    by_folder = files_df.groupBy(
        table.folder_key().alias("folder_key"),
        table.partition_text().alias("partition"),
    )
    return by_folder.agg(
        F.count("*").alias("data_files"), F.sum("length").alias("total_bytes")
    )


def partition_sizes(table: Table) -> DataFrame:
    """Return ``data_files`` and ``total_bytes`` for each ``partition`` of a versioned table."""
    sums = (F.sum(name).alias(name) for name in ("data_files", "total_bytes"))
    return folder_sizes(table).groupBy("partition").agg(*sums)


def table_snapshots(table: Table) -> DataFrame:
    """List the readable snapshots of a versioned table."""
    rows = [
        (s.id, s.committed_at, s.operation, s.id == table.current_id)
        for s in table.snapshots
    ]
    schema = "snapshot_id int, committed_at timestamp_ntz, operation string, is_current boolean"
    return literal_rows(table.spark, rows, schema)
