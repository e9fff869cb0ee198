"""Read event log records from Parquet files, text files or a Kafka topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.time import from_micros
from kerbline.sources.parquet import read_table, stream_with_schema, stream_files
from kerbline.sources.schemas import SCHEMAS
from kerbline.streaming.topics import Topic


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records in ``data_dir`` as a batch DataFrame."""
    return read_table(spark, data_dir, "trip_log")


def stream_log(spark: SparkSession, source: str) -> DataFrame:
    """Stream log records from Parquet files or ``kafka://servers/topic``, starting at the earliest record."""
    if (topic := Topic(source)).is_kafka:
        return from_kafka(topic.stream(spark))
    return stream_with_schema(spark, source, SCHEMAS["trip_log"])


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the text files at ``path`` from the beginning, with one ``line`` per row."""
    return stream_files(spark.readStream.format("text"), spark, path).withColumnRenamed(
        "value", "line"
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from the Kafka connector's schema to the log record schema."""
    return messages.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        from_micros(F.unix_micros("timestamp")).alias("appended_at"),
        F.expr("concat(coalesce(string(key), ''), ':', string(value))").alias("line"),
    )
