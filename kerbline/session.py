"""Helpers for creating and configuring Spark sessions and running independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Let equivalent stages share one generated class, even across sessions, so that JIT warm-up happens only once.
SHARED_GENERATED_CODE = {
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.artifact.isolation.enabled": False,
}

DEFAULTS = {
    **SHARED_GENERATED_CODE,
    "spark.ui.enabled": False,
    # Capturing a Python call site for every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "kerbline",
    master: str | None = None,
    conf: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in reversed(previous_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def settings_for_one_call(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Apply :func:`settings` under a lock, for threads that share a session.

    To avoid deadlock, the block must not wait on another of those threads.
    """
    with _settings_lock, settings(spark, values):
        yield


def clone_session(spark: SparkSession, values: Mapping[str, object]) -> SparkSession:
    """Clone the session with SQL setting overrides, leaving the original session unchanged."""
    clone = spark.newSession()
    inherited_conf = clone.conf.getAll
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    # The original session may have core settings, such as the checkpoint directory, that ``set`` would otherwise reject.
    clone.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for key, value in {**changed_conf, **values}.items():
        clone.conf.set(key, str(value))
    return clone


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that stragglers do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism
