"""Bronze layer: a deduplicated audit trail of CDC events with their before and after images."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.cdc.changes import stream_changes
from kerbline.operators.sequences import Sequences, next_non_null, row_number
from kerbline.sources.parquet import table_path
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage import writes
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table
from kerbline.streaming.runner import start_foreach_batch

_CHANGE_KEY = ["lsn", "trip_id"]
_AUDITED_COLUMNS = ("pu_zone_id", "fare", "status")


def ingest_changes(changes: DataFrame, path: str) -> Table:
    """Append a stream of changes to the bronze table at ``path``, skipping those already stored.

    Duplicates can arrive arbitrarily late, so deduplication checks the table rather than streaming state, which
    would grow without bound. This also makes batch replays after a failure idempotent.
    """
    bronze = Table.create(changes.sparkSession, path, SCHEMAS["trip_cdc"])

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        writes.insert_missing(bronze, batch.dropDuplicates(), _CHANGE_KEY)

    start_foreach_batch(changes, write_batch, bronze.progress)
    return bronze


def build_change_history(changes: DataFrame) -> DataFrame:
    """Flatten the before and after images of deduplicated changes and add ``version_no`` and ``next_lsn`` per trip."""
    image_cols = [
        f"{side}_row.{name} AS {side}_{name}"
        for side in ("before", "after")
        for name in _AUDITED_COLUMNS
    ]
    flat = changes.selectExpr("trip_id", "lsn", "op", "committed_at", *image_cols)
    return Sequences(flat, ["trip_id"], ["lsn"]).scan(
        flat, version_no=row_number(), next_lsn=next_non_null("lsn")
    )


def cdc_bronze_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the CDC feed into the bronze table and return each trip's version history, including deletes."""
    changes = stream_changes(spark, table_path(data_dir, "trip_cdc"))
    return build_change_history(
        ingest_changes(changes, output_folder(spark, out, "bronze")).read()
    )
