"""Batch jobs over the full event log: consumer lag, partition balance and log compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.text import line_key, line_value
from kerbline.functions.time import moment
from kerbline.operators.profiling import partition_balance
from kerbline.streaming.events import accepted_events
from kerbline.streaming.log import read_log


def consumer_lag(
    spark: SparkSession, data_dir: str, stopped_at: datetime = defaults.CONSUMER_STOP
) -> DataFrame:
    """Compute per-partition lag for a consumer group stopped at ``stopped_at``, before and after an offset reset."""
    end_offset = F.max("log_offset") + 1
    first_unread_offset = F.min(
        F.when(F.col("appended_at") >= moment(stopped_at), F.col("log_offset"))
    )
    committed_offset = F.coalesce(first_unread_offset, end_offset)
    return (
        read_log(spark, data_dir)
        .groupBy("log_partition")
        .agg(
            end_offset.alias("end_offset"),
            committed_offset.alias("committed_offset"),
            (end_offset - committed_offset).alias("lag"),
            (end_offset - F.min("log_offset")).alias("lag_after_reset"),
        )
    )


def partition_key_balance(
    spark: SparkSession, data_dir: str, partitions: int = 4
) -> DataFrame:
    """Compare partition skew when the log's events are keyed by trip ID and by city."""
    events = accepted_events(read_log(spark, data_dir))
    return partition_balance(events, ["trip_id", "city"], partitions).toDF(
        "key_choice",
        "events",
        "key_count",
        "largest_key_events",
        "largest_key_share",
        "partition_events",
    )


def compact_log_records(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, with the number of earlier records in ``superseded``."""
    return (
        records.where(F.col("line").contains(":"))
        .groupBy("log_partition", line_key("line").alias("event_key"))
        .agg(
            F.max("log_offset").alias("log_offset"),
            F.max_by(line_value("line"), "log_offset").alias("event_value"),
            (F.count("*") - 1).alias("superseded"),
        )
    )


def compact_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted event log: the latest record per partition and key, with offsets preserved."""
    return compact_log_records(read_log(spark, data_dir))
