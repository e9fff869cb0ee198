"""Executed plan summaries. Adaptive query execution (AQE) finalizes plans at run time, so use these after ``collect``."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """A query's planned and executed join strategies, shuffle count and AQE shuffle read optimizations."""

    planned_sort_merge_joins: int
    sort_merge_joins: int
    shuffled_hash_joins: int
    broadcast_joins: int
    shuffles: int
    adaptive_reads: list[str]


@dataclass(frozen=True)
class ScanSummary:
    """File scan metrics. ``file_bytes`` counts whole files; row group skipping is reflected in ``rows``."""

    folders: int
    files: int
    file_bytes: int
    rows: int


def plan_summary(executed_df: DataFrame) -> PlanSummary:
    """Summarize the joins and shuffles in the final physical plan."""
    nodes = list(_steps(executed_df._jdf.queryExecution().executedPlan()))
    executed_names = [name for name, _ in nodes]
    aqe_reads = {
        node.stringArgs().mkString() for name, node in nodes if name == "AQEShuffleRead"
    }
    planned_names = [
        name for name, _ in _steps(executed_df._jdf.queryExecution().sparkPlan())
    ]
    return PlanSummary(
        planned_sort_merge_joins=planned_names.count("SortMergeJoin"),
        sort_merge_joins=sum(
            name.startswith("SortMergeJoin") for name in executed_names
        ),
        shuffled_hash_joins=sum(
            name.startswith("ShuffledHashJoin") for name in executed_names
        ),
        broadcast_joins=executed_names.count("BroadcastHashJoin"),
        shuffles=executed_names.count("Exchange"),
        adaptive_reads=sorted(aqe_reads - {""}),
    )


def scan_summary(executed_df: DataFrame) -> ScanSummary:
    """Sum the metrics of all file scans in the executed plan."""
    nodes = _steps(executed_df._jdf.queryExecution().executedPlan())
    scan_metrics = [node.metrics() for name, node in nodes if name.startswith("Scan ")]

    def sum_metric(name: str) -> int:
        return sum(
            metrics.apply(name).value()
            for metrics in scan_metrics
            if metrics.contains(name)
        )

    return ScanSummary(
        sum_metric("numPartitions"),
        sum_metric("numFiles"),
        sum_metric("filesSize"),
        sum_metric("numOutputRows"),
    )


def _steps(node) -> Iterator[tuple[str, object]]:
    """Yield ``(name, node)`` for a physical operator and all of its descendants."""
    name = node.nodeName()
    yield name, node
    if name == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _steps(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _steps(children.apply(index))
