"""Publish closed fare windows to a topic as JSON records for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.text import to_json_line
from kerbline.functions.time import time_text
from kerbline.sources.parquet import table_path
from kerbline.storage.scratch import output_folder
from kerbline.streaming import runner
from kerbline.streaming.events import accepted_events
from kerbline.streaming.log import stream_log
from kerbline.streaming.topics import Topic
from kerbline.streaming.windows import (
    ONE_MINUTE_WINDOWS,
    WindowConfig,
    check_no_duplicate_windows,
    aggregate_fare_windows,
)

_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
_VALUE_SCHEMA = "window_start string, window_end string, city string, total_fare double, trips bigint"


def encode_window_records(windows: DataFrame) -> DataFrame:
    """Serialize each window as a JSON record with a null key. Bounds are UTC strings, and null fields are included."""
    bounds = (time_text(name).alias(name) for name in _WINDOW_BOUND_COLUMNS)
    value = to_json_line(*bounds, "city", "total_fare", "trips")
    return windows.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def decode_window_records(records: DataFrame) -> DataFrame:
    """Deserialize records into windows, keeping the raw JSON in ``record_value``."""
    payloads = records.select(F.col("value").cast("string").alias("record_value"))
    parsed = payloads.select(
        F.inline(F.array(F.from_json("record_value", _VALUE_SCHEMA))), "record_value"
    )
    return parsed.withColumns(
        {name: F.col(name).try_cast("timestamp_ntz") for name in _WINDOW_BOUND_COLUMNS}
    )


def publish_closed_windows(
    records: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    windowing: WindowConfig = ONE_MINUTE_WINDOWS,
) -> DataFrame:
    """Publish windows closed since the last run, check the topic for duplicates and return all published windows."""
    spark = records.sparkSession
    windows = aggregate_fare_windows(accepted_events(records), windowing)
    runner.run(
        spark,
        topic.writer(encode_window_records(windows)),
        checkpoint_dir,
        runner.get_window_settings(spark, emit_on_close=True),
    )
    published = decode_window_records(topic.read(spark))
    check_no_duplicate_windows(published)
    return published


def city_fares_topic_publish(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the event log's closed fare windows to a topic and return the topic's full decoded contents."""
    output_dir = output_folder(spark, out, "published")
    records = stream_log(spark, table_path(data_dir, "trip_log"))
    return publish_closed_windows(
        records, Topic(f"{output_dir}/topic"), f"{output_dir}/progress"
    )
