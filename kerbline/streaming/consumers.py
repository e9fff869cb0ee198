"""Consumers of raw log records: an exactly-once archiver and a counting consumer that supports replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.sources.parquet import table_path
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage import writes
from kerbline.storage.manifest import Change
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table
from kerbline.streaming import runner
from kerbline.streaming.log import stream_log

_READS_SCHEMA = """
    run string, log_partition bigint, records bigint, first_offset bigint, last_offset bigint, characters bigint"""


class LogArchive:
    """A table sink that stores every log record exactly once, regardless of where the job fails.

    A batch's rows and ID are committed atomically. A failure before the commit leaves nothing visible; after it,
    the batch is recognised and skipped when the restarted stream replays it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table.create(spark, path, SCHEMAS["trip_log"])
        self._marker = runner.BatchCommitTracker(self.table, self.table.progress)

    def follow(self, records: DataFrame) -> None:
        """Archive new records from a stream, resuming from the checkpoint left by this or an earlier process."""
        runner.start_foreach_batch(records, self.write_batch, self.table.progress)

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        if not self._marker.is_applied(batch_id):
            writes.append(self.table, records, self._marker.note(batch_id))


class CountingConsumer:
    """A consumer that records read statistics per run and partition, and can replay the log from the start."""

    def __init__(self, spark: SparkSession, path: str):
        self.reads = Table.create(spark, path, _READS_SCHEMA)

    def consume(self, records: DataFrame, run_name: str) -> None:
        """Consume all available records, starting from the checkpointed offsets."""
        checkpoint_dir = f"{self.reads.progress}/{self._rewinds()}"
        tracker = runner.BatchCommitTracker(self.reads, checkpoint_dir)

        def write_stats(batch: DataFrame, batch_id: int) -> None:
            if not tracker.is_applied(batch_id):
                stats = batch.groupBy(
                    F.lit(run_name).alias("run"), "log_partition"
                ).agg(
                    F.count("*").alias("records"),
                    F.min("log_offset").alias("first_offset"),
                    F.max("log_offset").alias("last_offset"),
                    F.sum("length").alias("characters"),
                )
                writes.append(self.reads, stats, tracker.note(batch_id))

        runner.start_foreach_batch(
            records.selectExpr("log_partition", "log_offset", "length(line) AS length"),
            write_stats,
            checkpoint_dir,
        )

    def rewind(self) -> None:
        """Make the next run start from the beginning with a new checkpoint. The log and old checkpoints are kept."""
        self.reads.commit(Change("rewind", properties={"rewinds": self._rewinds() + 1}))

    def report(self, *run_names: str) -> DataFrame:
        """Return the given runs' read statistics for every partition the consumer has ever seen."""
        stats = self.reads.read()
        run_partitions = stats.select(
            F.explode(F.lit(list(run_names))).alias("run"), "log_partition"
        )
        return (
            stats.where(F.col("run").isin(*run_names))
            .unionByName(run_partitions, allowMissingColumns=True)
            .groupBy("run", "log_partition")
            .agg(
                total("records").alias("records"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                total("characters").alias("characters"),
            )
        )

    def _rewinds(self) -> int:
        return self.reads.refresh().properties.get("rewinds") or 0


def log_replay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Consume the log, resume with no new data, then rewind and replay it. Return each run's read statistics."""
    records = stream_log(spark, table_path(data_dir, "trip_log"))
    consumer = CountingConsumer(spark, output_folder(spark, out, "consumer"))
    consumer.consume(records, "first")
    consumer.consume(records, "resumed")
    consumer.rewind()
    consumer.consume(records, "replayed")
    return consumer.report("first", "resumed", "replayed")
