"""Batch and streaming Parquet readers. Explicit schemas avoid the Spark job that infers a schema from footers."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbline.session import total_cores, settings_for_one_call
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage import files

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``. The path may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return read_with_schema(spark, table_path(data_dir, name), SCHEMAS[name])


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files with an explicit schema, which may select a subset of their columns."""
    return spark.read.schema(schema).parquet(path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per directory."""
    return settings_for_one_call(
        spark, {_LISTING_PARALLELISM_SETTING: total_cores(spark)}
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, base_path: str
) -> DataFrame:
    """Read the given partition directories under ``base_path``. Return an empty DataFrame if there are none."""
    reader = spark.read.schema(schema)
    if not folders:
        return reader.parquet()
    with limit_listing_parallelism(spark):
        return reader.option("basePath", base_path).parquet(
            *map(files.literal_pattern, folders)
        )


def stream_files(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    """Stream a single file, or the files that arrive in a directory and its subdirectories."""
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, so match a single file with a glob pattern.
        folder, _, name = files.literal_pattern(
            files.qualify_path(spark, path)
        ).rpartition("/")
        return reader.load(f"{folder}/{{{name}}}")
    return reader.option("recursiveFileLookup", True).load(path)


def stream_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files with an explicit schema, starting with the existing files."""
    return stream_files(spark.readStream.format("parquet").schema(schema), spark, path)
