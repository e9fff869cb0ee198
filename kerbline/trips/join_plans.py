"""Benchmark a join and aggregation under different planner settings and skew mitigation strategies."""

import statistics
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.profiling import top_keys
from kerbline.operators.skew import MIN_BYTES_SETTING, hot_key_split_join, salted_join
from kerbline.plans.executed import plan_summary
from kerbline.plans.sizes import MEGABYTE, estimated_bytes
from kerbline.plans.stragglers import straggler_report
from kerbline.plans.tasks import TaskLog
from kerbline.session import SHARED_GENERATED_CODE, shuffle_partitions, clone_session
from kerbline.sources.literals import literal_rows
from kerbline.sources.parquet import read_table
from kerbline.trips.fares import HOT_DRIVER_COUNT, get_reportable_trips

_REPORT_SCHEMA = """
    setup string, planned_sort_merge_joins int, sort_merge_joins int, shuffled_hash_joins int, broadcast_joins int,
    shuffles int, adaptive_reads array<string>, join_tasks bigint, max_task_rows bigint, max_to_mean double,
    max_to_median double, trips bigint, total_fare decimal(20,2), seconds double"""

_AQE_SETTING = "spark.sql.adaptive.enabled"
_NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
_AQE_BROADCAST_SETTINGS = {
    **_NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": 10 * MEGABYTE,
}


def _plain(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    return trips.join(drivers, "driver_id")


def _join_with_salting(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    return salted_join(trips, drivers, ["driver_id"])


def _join_with_hot_key_isolation(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    hot_drivers = top_keys(
        trips.where("driver_id IS NOT NULL"), "driver_id", HOT_DRIVER_COUNT
    ).collect()
    return hot_key_split_join(
        trips, drivers, "driver_id", [row.driver_id for row in hot_drivers]
    )


@dataclass(frozen=True)
class JoinStrategy:
    """A named combination of session settings and a function that joins trips to drivers."""

    name: str
    settings: Mapping[str, object]
    join: Callable[[DataFrame, DataFrame], DataFrame] = _plain


def build_default_strategies(partition_bytes: int) -> list[JoinStrategy]:
    """Return the default join strategies to compare.

    AQE only splits partitions above a size threshold, so it is set from the mean partition size, ``partition_bytes``.
    """
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.enabled": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes,
    }
    return [
        JoinStrategy("static", {_AQE_SETTING: False, **_NO_BROADCAST_SETTINGS}),
        JoinStrategy("adaptive", {_AQE_SETTING: True, **_NO_BROADCAST_SETTINGS}),
        JoinStrategy("adaptive_broadcast_allowed", {_AQE_SETTING: True}),
        JoinStrategy(
            "adaptive_runtime_switch", {_AQE_SETTING: True, **_AQE_BROADCAST_SETTINGS}
        ),
        JoinStrategy(
            "adaptive_skew_split",
            {_AQE_SETTING: True, **_NO_BROADCAST_SETTINGS, **skew_join_settings},
        ),
        JoinStrategy(
            "hot_keys_salted",
            {_AQE_SETTING: False, **_NO_BROADCAST_SETTINGS, MIN_BYTES_SETTING: 0},
            _join_with_salting,
        ),
        JoinStrategy(
            "hot_keys_isolated",
            {_AQE_SETTING: False, **_NO_BROADCAST_SETTINGS},
            _join_with_hot_key_isolation,
        ),
    ]


def _measure(spark: SparkSession, data_dir: str, strategy: JoinStrategy) -> tuple:
    """Run the fares-per-city query in an isolated session and return its metrics as a report row."""
    session = clone_session(spark, SHARED_GENERATED_CODE)
    trips = get_reportable_trips(
        read_table(session, data_dir, "trips"),
        read_table(session, data_dir, "zone_lookup"),
    )
    for key, value in strategy.settings.items():
        session.conf.set(key, str(value))

    start_time = time.perf_counter()
    # Group by the join's partition ID as well, to get per-task row counts without a second pass.
    joined_df = strategy.join(
        trips, read_table(session, data_dir, "drivers").select("driver_id")
    )
    by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "city", "task"
    )
    query = by_task.agg(
        F.sum("total_amount").alias("total_fare"), F.count("*").alias("trips")
    )
    totals = query.collect()
    elapsed_seconds = time.perf_counter() - start_time

    rows_per_task = Counter()
    for row in totals:
        rows_per_task[row.task] += row.trips
    max_task_rows = max(rows_per_task.values(), default=0)
    skew_ratios = (
        max_task_rows / stat(rows_per_task.values()) if rows_per_task else None
        for stat in (statistics.mean, statistics.median)
    )
    total_fare = sum(row.total_fare for row in totals)
    return (
        strategy.name,
        *astuple(plan_summary(query)),
        len(rows_per_task),
        max_task_rows,
        *skew_ratios,
        rows_per_task.total(),
        total_fare,
        elapsed_seconds,
    )


def join_plan_report(
    spark: SparkSession, data_dir: str, setups: Sequence[JoinStrategy] | None = None
) -> DataFrame:
    """Report join operators, shuffles, task skew and runtime of the fares-per-city query for each strategy.

    ``max_to_median`` is the ratio of the largest join task's row count to the median, so 1 means no skew. Every
    strategy also includes the zone lookup join, and all produce the same ``trips`` and ``total_fare``.
    """
    if setups is None:
        shuffle_input_df = read_table(spark, data_dir, "trips").select(
            "driver_id", "total_amount"
        )
        setups = build_default_strategies(
            max(1, estimated_bytes(shuffle_input_df) // shuffle_partitions(spark))
        )
    return literal_rows(
        spark,
        [_measure(spark, data_dir, strategy) for strategy in setups],
        _REPORT_SCHEMA,
    )


def stage_straggler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to drivers without skew mitigation and compare each stage's largest task with its median task."""
    session = clone_session(
        spark, {**SHARED_GENERATED_CODE, _AQE_SETTING: False, **_NO_BROADCAST_SETTINGS}
    )
    joined_df = _plain(
        *(read_table(session, data_dir, name) for name in ("trips", "drivers"))
    )
    with TaskLog(spark) as task_log, task_log.labelled("join"):
        joined_df.write.format("noop").mode("append").save()
    return straggler_report(task_log.tasks())
