"""Run streaming queries. Each run resumes from its checkpoint, processes the available data and stops.

This suits scheduled jobs. To keep queries running instead, set ``spark.kerbline.stream.interval`` to a trigger
interval such as ``10 seconds``. Both modes can use the same checkpoint directory.
"""

import json
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.session import settings_for_one_call, shuffle_partitions
from kerbline.storage import files
from kerbline.storage.table import Table

INTERVAL_SETTING = "spark.kerbline.stream.interval"

# The number of state stores is fixed on a query's first run. The default is one per shuffle partition.
STATE_PARTITIONS_SETTING = "spark.kerbline.stream.statePartitions"

# On a mounted file system, Spark's default checkpoint file manager spawns several shell commands per file.
_DIRECT_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    sql_settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run a streaming query with query-specific ``sql_settings`` and return it after it terminates."""
    interval = spark.conf.get(INTERVAL_SETTING, None)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_settings = (
        _DIRECT_CHECKPOINT_SETTINGS
        if files.qualify_path(spark, checkpoint_dir).startswith("file:")
        else {}
    )
    with settings_for_one_call(spark, {**checkpoint_settings, **(sql_settings or {})}):
        query = triggered_writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def get_window_settings(spark: SparkSession, emit_on_close: bool) -> dict[str, object]:
    """Return the SQL settings for a query whose only stateful operator is a windowed aggregation."""
    state_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(shuffle_partitions(spark))
    )
    return {
        "spark.sql.shuffle.partitions": state_partitions,
        # With chained stateful operators allowed, Spark would filter late events by the previous batch's watermark.
        "spark.sql.streaming.statefulOperator.allowMultiple": False,
        # No-data micro-batches are only needed to emit the windows closed by the previous batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": emit_on_close,
    }


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Call ``process_batch`` on each new micro-batch of a stateless stream. A failure may replay the last batch."""
    return run(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
    )


class BatchCommitTracker:
    """Records the batch ID in each table commit so that replays can be detected, giving exactly-once writes.

    Batch IDs restart with each checkpoint directory, so they are stored under the query ID that Spark assigned.
    """

    def __init__(self, table: Table, checkpoint_dir: str):
        self._table = table
        self._progress = checkpoint_dir

    @cached_property
    def _property(self) -> str:
        query_metadata = json.loads(
            files.read_text(self._table.spark, f"{self._progress}/metadata")
        )
        return f"last batch of stream {query_metadata['id']}"

    def is_applied(self, batch_id: int) -> bool:
        last_batch_id = self._table.refresh().properties.get(self._property)
        return last_batch_id is not None and batch_id <= last_batch_id

    def note(self, batch_id: int) -> dict[str, int]:
        """Return the table property that marks the batch as applied, to be committed with its rows."""
        return {self._property: batch_id}
