"""Intermediate results, stored in the cluster's shared ``spark.checkpoint.dir`` so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from kerbline.plans.measures import ObservedFrame
from kerbline.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def run_folder(spark: SparkSession) -> str:
    """Return this application's folder in the shared checkpoint directory. It is deleted on application exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _run_folders:
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        parent = files.qualify_path(
            spark, checkpoint_dir or f"file://{tempfile.gettempdir()}"
        )
        folder = files.reserve_folder(parent, "kerbline-")
        files.make_folder(spark, folder)
        files.remove_owned_at_exit(spark, folder)
        _run_folders[cache_key] = folder
    return _run_folders[cache_key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Reserve a new folder on shared storage that, by default, lasts until the application exits."""
    return files.reserve_folder(_block_folder.get() or run_folder(spark), f"{prefix}-")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch folders this thread reserves to the ``with`` block, deleting them when it exits."""
    folder = scratch_folder(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        files.remove_owned(spark, folder)


def output_folder(spark: SparkSession, out: str | None, prefix: str) -> str:
    """Return a job's output path: ``out`` if given, or a scratch folder if the caller only needs the DataFrame."""
    return out.rstrip("/") if out else scratch_folder(spark, prefix)


class Checkpoint:
    """A DataFrame materialized as Parquet in scratch space.

    This truncates lineage, freezes non-deterministic results and, unlike an RDD checkpoint, gives the planner
    accurate size statistics. ``metrics`` are aggregates observed during the write, without an extra pass.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self.folder = scratch_folder(self._spark, "checkpoint")
        observed = ObservedFrame(rows, **metrics)
        observed.rows.write.parquet(self.folder)
        self.metrics = observed.metrics

    @cached_property
    def rows(self) -> DataFrame:
        """The checkpointed DataFrame, bound to the session that wrote it."""
        return self.read(self._spark)

    def read(self, spark: SparkSession, *others: "Checkpoint") -> DataFrame:
        """Read this checkpoint and ``others`` with the same schema in one scan, in any session of the application."""
        return spark.read.schema(self._schema).parquet(
            *(checkpoint.folder for checkpoint in (self, *others))
        )

    def release(self) -> None:
        """Delete the checkpoint files. Call this only once ``rows`` is no longer needed."""
        files.remove_owned(self._spark, self.folder)

    def replacing(self, previous: "Checkpoint | None") -> "Checkpoint":
        """Release the checkpoint this one was computed from, if any, and return ``self``."""
        if previous:
            previous.release()
        return self


def read_checkpoints(
    checkpoints: Sequence[Checkpoint], spark: SparkSession | None = None
) -> DataFrame:
    """Read one or more checkpoints with the same schema in a single scan."""
    first, *others = checkpoints
    return first.read(spark or first.rows.sparkSession, *others)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    return Checkpoint(rows).rows
