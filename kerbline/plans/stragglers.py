"""Distinguish data skew from slow executors by comparing each stage's maximum and median task metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("rows", "shuffle_bytes", "seconds")


def straggler_report(
    tasks: DataFrame, factor: float = 2.0, min_delay: float = 0.5
) -> DataFrame:
    """Report each metric's maximum, median and their ratio per stage, from :func:`~kerbline.plans.tasks.read_tasks`.

    ``diagnosis`` is ``skew`` if a task exceeds ``factor`` times the median rows or shuffle bytes. Otherwise it is
    ``slow_task`` if a task exceeds ``factor`` times the median duration and runs at least ``min_delay`` seconds
    longer than the median, which suggests a slow executor. All other stages are ``even``.
    """
    stages = tasks.groupBy("stage_id").agg(
        F.count("*").alias("tasks"),
        *(F.max(name).alias(f"max_{name}") for name in METRICS),
        *(F.median(name).alias(f"median_{name}") for name in METRICS),
        F.max_by("executor", "seconds").alias("slowest_executor"),
    )
    is_outlier = {
        name: F.col(f"max_{name}") > factor * F.col(f"median_{name}")
        for name in METRICS
    }
    is_delayed = is_outlier["seconds"] & (
        F.col("max_seconds") - F.col("median_seconds") >= min_delay
    )
    diagnosis = F.when(is_outlier["rows"] | is_outlier["shuffle_bytes"], "skew").when(
        is_delayed, "slow_task"
    )
    ratios = {
        f"{name}_ratio": F.try_divide(f"max_{name}", f"median_{name}")
        for name in METRICS
    }
    return stages.withColumns({**ratios, "diagnosis": diagnosis.otherwise("even")})
