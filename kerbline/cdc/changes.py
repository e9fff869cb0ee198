"""Read and parse CDC events, and reconstruct table state from them.

Events can be late, duplicated or out of order, and their timestamps are not monotonic. Only ``lsn``, the
source database's log sequence number, reliably orders a trip's changes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.text import to_json_line
from kerbline.functions.time import from_micros, moment, to_micros
from kerbline.sources.parquet import read_table, stream_with_schema, stream_files
from kerbline.sources.schemas import BILLING_RECORD, SCHEMAS
from kerbline.trips.rules import with_city

RECORD_FIELDS = ("pu_zone_id", "fare", "status", "updated_at")

_ENVELOPE_SCHEMA = f"""
    op string, before {BILLING_RECORD}, after {BILLING_RECORD},
    source struct<lsn: bigint, ts_ms: bigint, ts_us: bigint>"""
_ENVELOPE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Keep deletes, plus snapshot reads, inserts and updates that have an after image."""
    return feed.where("op = 'd' OR op IN ('r', 'c', 'u') AND after_row IS NOT NULL")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid changes from the CDC feed in ``data_dir``, without deduplicating."""
    return filter_valid_changes(read_table(spark, data_dir, "trip_cdc"))


def stream_changes(spark: SparkSession, path: str) -> DataFrame:
    """Stream valid changes from the CDC files at ``path``."""
    return filter_valid_changes(stream_with_schema(spark, path, SCHEMAS["trip_cdc"]))


def stream_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Stream valid changes from text files with one JSON envelope per line."""
    return from_envelopes(stream_files(spark.readStream.format("text"), spark, path))


def encode_envelope() -> Column:
    """Serialize a CDC row as a JSON envelope ``{op, before, after, source: {lsn, ts_us}}``."""
    source = F.struct("lsn", to_micros("committed_at").alias("ts_us")).alias("source")
    return to_json_line(
        "op",
        F.col("before_row").alias("before"),
        F.col("after_row").alias("after"),
        source,
    )


def parse_envelope(column: str) -> Column:
    """Parse a JSON envelope into a CDC struct. ``ts_us`` falls back to ``ts_ms``, and missing fields are null."""

    def to_change_struct(parsed: Column) -> Column:
        commit_micros = F.coalesce(
            parsed.source.ts_us, F.try_multiply(parsed.source.ts_ms, F.lit(1000))
        )
        return F.struct(
            parsed.source.lsn.alias("lsn"),
            F.coalesce(parsed.after.trip_id, parsed.before.trip_id).alias("trip_id"),
            parsed.op.alias("op"),
            parsed.before.alias("before_row"),
            parsed.after.alias("after_row"),
            from_micros(commit_micros).alias("committed_at"),
        )

    parsed = F.from_json(
        F.col(column).cast("string"),
        _ENVELOPE_SCHEMA,
        {"timestampNTZFormat": _ENVELOPE_TIMESTAMP_FORMAT},
    )
    return F.get(F.transform(F.array(parsed), to_change_struct), 0)


def from_envelopes(messages: DataFrame, column: str = "value") -> DataFrame:
    """Parse a batch or stream of JSON envelopes and return the valid changes."""
    feed = messages.select(F.inline(F.array(parse_envelope(column))))
    return filter_valid_changes(feed).where("lsn IS NOT NULL AND trip_id IS NOT NULL")


def latest_value(column: str, condition: Column | None = None) -> Column:
    """Aggregate a trip's changes, optionally filtered by ``condition``, to the latest value of ``column``.

    Changes with the same ``lsn`` are duplicates, so columns aggregated this way always come from the same change.
    """
    return F.max_by(
        column, F.col("lsn") if condition is None else F.when(condition, F.col("lsn"))
    )


def is_live(condition: Column | None = None) -> Column:
    """Return an aggregate that is true if a trip's latest change matching ``condition`` exists and is not a delete."""
    lsn = F.col("lsn") if condition is None else F.when(condition, F.col("lsn"))
    return F.max_by(F.col("op") != "d", lsn).eqNullSafe(True)


def get_current_state(changes: DataFrame) -> DataFrame:
    """Reconstruct the current source table, with the ``lsn`` of each row's latest change."""
    fields = (latest_value(f"after_row.{name}").alias(name) for name in RECORD_FIELDS)
    trips = changes.groupBy("trip_id").agg(
        *fields, F.max("lsn").alias("lsn"), is_live().alias("live")
    )
    return trips.where("live").drop("live")


def cdc_state_as_of(
    spark: SparkSession, data_dir: str, at: datetime = defaults.AUDIT_TIMESTAMP
) -> DataFrame:
    """Return the state of each trip just before ``at``, flagging trips that have changed since."""
    before_cutoff = F.col("committed_at") < moment(at)
    return (
        read_changes(spark, data_dir)
        .groupBy("trip_id")
        .agg(
            *(
                latest_value(f"after_row.{name}", before_cutoff).alias(name)
                for name in ("pu_zone_id", "fare", "status")
            ),
            latest_value("lsn", before_cutoff).alias("lsn"),
            F.bool_or(~before_cutoff).alias("changed_later"),
            is_live(before_cutoff).alias("live"),
        )
        .where("live")
        .drop("live")
    )


def current_fares_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and sum fares by city and billing status, using the latest state of each trip."""
    trips = get_current_state(read_changes(spark, data_dir))
    by_zone = trips.groupBy("pu_zone_id", "status").agg(
        F.count("*").alias("trips"), F.sum("fare").alias("fare")
    )
    return (
        with_city(by_zone, read_table(spark, data_dir, "zone_lookup"))
        .groupBy("city", "status")
        .agg(F.sum("trips").alias("trips"), F.sum("fare").alias("total_fare"))
    )
