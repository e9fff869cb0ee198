"""Decode the log's ``key:json`` lines into typed events, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.text import (
    json_number,
    parse_json_object,
    json_string,
    line_key,
    line_value,
)
from kerbline.sources.parquet import table_path
from kerbline.storage.scratch import output_folder
from kerbline.streaming import runner
from kerbline.streaming.log import stream_log

EVENT_SCHEMA = {
    "trip_id": "string",
    "city": "string",
    "fare": "double",
    "event_ts": "timestamp_ntz",
}

_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,3})?"
)
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?"

# Fast path: nearly every line has exactly the four fields, in order and without escapes. Splitting such a line on
# quotes is several times faster than JSON parsing and produces the same event.
_PLAIN_FIELDS_PATTERN = rf'"trip_id": ?{_STRING_PATTERN}, ?"city": ?{_STRING_PATTERN}, ?"fare": ?{_NUMBER_PATTERN}, ?"event_ts": ?"{_TIMESTAMP_PATTERN}"'
_PLAIN_LINE_PATTERN = rf'\A[^:"]*+:\{{{_PLAIN_FIELDS_PATTERN}\}}\z'


def decode(records: DataFrame) -> DataFrame:
    """Parse each ``line``, adding its ``event_key``, its typed fields and any rejection reason in ``problem``.

    A valid line has a key, one JSON object and a valid event timestamp. Other fields of the wrong type become null.
    """
    parsed = parse_json_object(
        line_value("line"), list(EVENT_SCHEMA), _parse_typed_fields
    )
    event = F.when(
        F.col("line").rlike(_PLAIN_LINE_PATTERN), _parse_plain_fields("line")
    ).otherwise(parsed)
    is_valid = F.col("_event.event_ts").isNotNull()
    key = line_key("line")
    reject_reason = (
        F.when(key.isNull(), "no_key")
        .when(F.col("_event").isNull(), "bad_json")
        .otherwise("bad_time")
    )
    # Exploding a one-element array stops Spark from re-evaluating the parse for every filter and column.
    return records.withColumn("_event", F.explode(F.array(event))).select(
        *records.columns,
        key.alias("event_key"),
        *(
            F.when(is_valid, F.col(f"_event.{name}")).alias(name)
            for name in EVENT_SCHEMA
        ),
        F.when(~is_valid, reject_reason).alias("problem"),
    )


def _parse_plain_fields(line_col: str) -> Column:
    def get_token(position: int) -> Column:
        return F.substring_index(F.substring_index(line_col, '"', position), '"', -1)

    return _build_event_struct(
        get_token(4), get_token(8), F.btrim(get_token(11), F.lit(":, ")), get_token(14)
    )


def _parse_typed_fields(fields: Column) -> Column:
    ts = F.regexp_substr(
        json_string(fields.event_ts), F.lit(rf"\A{_TIMESTAMP_PATTERN}\z")
    )
    return _build_event_struct(
        json_string(fields.trip_id),
        json_string(fields.city),
        json_number(fields.fare),
        ts,
    )


def _build_event_struct(*values: Column) -> Column:
    fields = zip(values, EVENT_SCHEMA.items(), strict=True)
    return F.struct(
        *(value.try_cast(data_type).alias(name) for value, (name, data_type) in fields)
    )


def accepted_events(records: DataFrame) -> DataFrame:
    """Decode log records and return only the valid events."""
    return decode(records).where("event_ts IS NOT NULL").drop("line", "problem")


def parse_to_sink(records: DataFrame, sink: str, checkpoint_dir: str) -> DataFrame:
    """Decode a log stream into ``accepted`` and ``rejected`` partitions. Only rejected records keep the raw line."""
    spark = records.sparkSession
    decoded = decode(records).selectExpr(
        "log_partition",
        "log_offset",
        "event_key",
        *EVENT_SCHEMA,
        "problem",
        "IF(problem IS NULL, NULL, line) AS line",
        "IF(problem IS NULL, 'accepted', 'rejected') AS outcome",
    )
    runner.run(
        spark,
        decoded.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", sink),
        checkpoint_dir,
    )
    return spark.read.schema(decoded.schema).parquet(sink)


def trip_log_parse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return every log record as a typed event, or with the reason its line was rejected."""
    folder = output_folder(spark, out, "parsed")
    records = stream_log(spark, table_path(data_dir, "trip_log"))
    return parse_to_sink(records, f"{folder}/events", f"{folder}/progress").drop(
        "line", "outcome"
    )
