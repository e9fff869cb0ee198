"""Per-task metrics from Spark's event log."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.storage import files
from kerbline.storage.scratch import materialize, scratch_folder

_LABEL_PROPERTY = "kerbline.label"

# Fields of the stage-submitted and task-end events. Names must match the event log.
_EVENT_SCHEMA = f"""
    Event string, `Stage ID` int, `Stage Info` struct<`Stage ID`: int>, Properties struct<`{_LABEL_PROPERTY}`: string>,
    `Task End Reason` struct<Reason: string>, `Task Info` struct<Host: string, `Executor ID`: string>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Input Metrics`: struct<`Bytes Read`: bigint, `Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<
            `Remote Bytes Read`: bigint, `Local Bytes Read`: bigint, `Total Records Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>"""


def read_tasks(spark: SparkSession, event_log: str) -> DataFrame:
    """Read one row per successful task from an application's uncompressed event log file or directory."""
    events = (
        spark.read.schema(_EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(event_log)
    )
    events = materialize(
        events.where(
            F.col("Event").isin("SparkListenerTaskEnd", "SparkListenerStageSubmitted")
        )
    )
    labels = events.selectExpr(
        "`Stage Info`.`Stage ID` AS stage_id",
        f"Properties.`{_LABEL_PROPERTY}` AS label",
    ).distinct()
    succeeded_df = events.where("`Task End Reason`.Reason = 'Success'").select(
        "Stage ID", "Task Info.*", "Task Metrics.*"
    )
    flattened_df = succeeded_df.select(
        "*", "Input Metrics.*", "Shuffle Read Metrics.*", "Shuffle Write Metrics.*"
    )
    tasks = flattened_df.selectExpr(
        "`Stage ID` AS stage_id",
        "concat(Host, '/', `Executor ID`) AS executor",
        "`Records Read` + `Total Records Read` AS rows",
        "`Bytes Read` AS bytes_read",
        "`Remote Bytes Read` + `Local Bytes Read` + `Shuffle Bytes Written` AS shuffle_bytes",
        "`Executor Run Time` / 1000 AS seconds",
    )
    return tasks.join(labels, "stage_id", "left")


class TaskLog:
    """Context manager that writes an event log to scratch storage, even if cluster event logging is disabled."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "events")

    def __enter__(self) -> Self:
        jvm = self._spark._jvm
        context = self._spark._jsc.sc()
        files.make_folder(self._spark, self._folder)
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            context.applicationId(),
            context.applicationAttemptId(),
            jvm.org.apache.hadoop.fs.Path(self._folder).toUri(),
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        self._listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(self._listener)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        context = self._spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(self._listener)
        self._listener.stop()

    @contextmanager
    def labelled(self, label: str) -> Iterator[None]:
        """Label the jobs that the current thread submits inside the ``with`` block."""
        self._spark.sparkContext.setLocalProperty(
            _LABEL_PROPERTY, f"{self._folder}/{label}"
        )
        try:
            yield
        finally:
            self._spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, None)

    def tasks(self) -> DataFrame:
        """Return the labelled jobs' tasks, excluding other concurrent jobs. Call this after the ``with`` block exits."""
        labelled_df = read_tasks(self._spark, self._folder).where(
            F.col("label").startswith(self._folder)
        )
        return labelled_df.withColumn(
            "label", F.substr("label", F.lit(len(self._folder) + 2))
        )
