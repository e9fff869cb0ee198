"""The message-passing join shared by iterative graph jobs, which sends node values along outgoing edges."""

import math
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.skew import SALT, HotKeys
from kerbline.session import SHARED_GENERATED_CODE, total_cores, clone_session
from kerbline.storage.scratch import Checkpoint

# Use all cores, provided the number of edges per task stays within these bounds.
_MIN_EDGES_PER_TASK = 10_000
_MAX_EDGES_PER_TASK = 4_000_000

# Every iteration has the same plan shape and a known size, so replanning after each would cost more than it saves.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.constraintPropagation.enabled": False,
}


class PartitionedEdges:
    """An immutable copy of the edges from ``src`` to ``dst``, partitioned and sorted once for repeated joins.

    Those joins shuffle only the node values. The cache is backed by a checkpoint, so a lost executor's partitions
    are simply reread. Exiting the ``with`` block releases both. ``metrics`` are aggregated over the edges.

    Every node must have a self-loop. Each iteration then references the previous result only once, so several
    iterations can be chained without the plan doubling in size each time.
    """

    def __init__(self, links: DataFrame, /, **metrics: Column):
        self._stored = Checkpoint(
            links, links=F.count("*"), nodes=F.expr("count_if(src = dst)"), **metrics
        )
        self.metrics = self._stored.metrics

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Release the cache and checkpoint. Any results derived from them must already be materialized."""
        if "_partitioned" in vars(self):
            self._partitioned.unpersist()
        self._stored.release()

    @cached_property
    def spark(self) -> SparkSession:
        """The session used for iterations, with the number of shuffle partitions tuned to the edge count."""
        parent_session = self._stored.rows.sparkSession
        edge_count = self.metrics["links"]
        usable_cores = min(
            total_cores(parent_session), math.ceil(edge_count / _MIN_EDGES_PER_TASK)
        )
        num_partitions = max(
            2, usable_cores, math.ceil(edge_count / _MAX_EDGES_PER_TASK)
        )
        return clone_session(
            parent_session,
            {
                **_STATIC_PLAN_CONF,
                **SHARED_GENERATED_CODE,
                "spark.sql.shuffle.partitions": num_partitions,
            },
        )

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys: nodes with too many edges for one task. Their edges are salted."""
        return HotKeys.find(self._stored.read(self.spark), ["src"])

    @cached_property
    def _partitioned(self) -> DataFrame:
        edges = self._stored.read(self.spark)
        salted = self.hubs.salt(edges, ["src"]) if self.hubs else edges
        return (
            salted.repartition(*self._join_keys)
            .sortWithinPartitions(*self._join_keys)
            .persist()
        )

    @property
    def _join_keys(self) -> list[str]:
        return ["src", SALT] if self.hubs else ["src"]

    def nodes(self) -> DataFrame:
        """Return each ``node`` with the other columns of its self-loop, as the initial state for iterations."""
        return (
            self._stored.read(self.spark)
            .where("src = dst")
            .drop("src")
            .withColumnRenamed("dst", "node")
        )

    def leaving(self, node_values: DataFrame) -> DataFrame:
        """Join each node's values to its outgoing edges, matching ``node`` to ``src``."""
        src_values = node_values.withColumnRenamed("node", "src")
        if self.hubs:
            src_values = self.hubs.replicate(src_values, ["src"])
        return src_values.join(self._partitioned.hint("merge"), self._join_keys)
