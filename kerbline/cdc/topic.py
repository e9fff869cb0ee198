"""Serialize CDC events as JSON topic records and ingest those records into the bronze table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.cdc.changes import RECORD_FIELDS, parse_envelope, encode_envelope
from kerbline.functions.text import is_json, to_json_line
from kerbline.session import run_concurrently
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage import writes
from kerbline.storage.scratch import materialize, short_lived_scratch
from kerbline.storage.table import Table
from kerbline.streaming.runner import BatchCommitTracker, start_foreach_batch


def to_topic_records(feed: DataFrame) -> DataFrame:
    """Serialize CDC rows as topic records, keyed by ``trip_id`` so that a trip's changes stay in one partition."""
    return feed.select(
        to_json_line("trip_id").alias("key"), encode_envelope().alias("value")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Parse records into CDC rows, with the raw payload in ``record_value`` and any validation error in ``problem``."""
    raw = records.selectExpr(
        "string(key) AS record_key", "string(value) AS record_value"
    )
    # Using a generator (explode) stops Spark from reparsing the JSON for every column.
    parsed = raw.withColumn(
        "change",
        F.explode(
            F.array(F.when(is_json("record_value"), parse_envelope("record_value")))
        ),
    )
    error_expr = """
        CASE WHEN change IS NULL THEN 'bad_json'
             WHEN (change.op IN ('r', 'c', 'u', 'd')) IS NOT TRUE THEN 'bad_op'
             WHEN change.after_row IS NULL AND change.op != 'd' THEN 'no_after' END AS problem"""
    fields = (
        f"change.{name}"
        for name in ("lsn", "op", "before_row", "after_row", "committed_at")
    )
    trip_id_expr = "from_json(record_key, 'trip_id bigint').trip_id AS trip_id"
    return parsed.selectExpr(trip_id_expr, *fields, "record_value", error_expr)


class TopicSink:
    """Exactly-once sink that routes topic records to the ``bronze`` or ``rejected`` table under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.progress = f"{path}/_progress"
        self.bronze = Table.create(
            spark, f"{path}/bronze", f"{SCHEMAS['trip_cdc']}, record_value string"
        )
        self.rejected = Table.create(
            spark, f"{path}/rejected", f"{self.bronze.schema.toDDL()}, problem string"
        )

    def follow(self, records: DataFrame) -> None:
        """Ingest new records from a stream, resuming from the last checkpoint even after a restart."""
        start_foreach_batch(records.select("key", "value"), self._land, self.progress)

    def read(self) -> DataFrame:
        """Return the union of both tables, with the before and after images flattened into columns."""
        records = self.bronze.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        image_cols = (
            f"{side}_row.{name} AS {side}_{name}"
            for side in ("before", "after")
            for name in RECORD_FIELDS
        )
        return records.selectExpr(
            "trip_id",
            "lsn",
            "op",
            "committed_at",
            *image_cols,
            "problem",
            "record_value",
        )

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        def append_once(table: Table, df: DataFrame) -> None:
            if not (tracker := BatchCommitTracker(table, self.progress)).is_applied(
                batch_id
            ):
                writes.append(table, df, tracker.note(batch_id))

        with short_lived_scratch(self.spark):
            decoded = materialize(decode_records(batch))
            run_concurrently(
                self.spark,
                partial(append_once, self.bronze, decoded.where("problem IS NULL")),
                partial(
                    append_once, self.rejected, decoded.where("problem IS NOT NULL")
                ),
            )
