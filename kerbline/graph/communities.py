"""Community detection with a synchronous variant of the Louvain method for modularity optimization.

In each sweep, nodes move to the neighbouring community with the largest modularity gain. Only a pseudo-random
subset may move per sweep, which keeps neighbours from oscillating. Once the sweeps converge, each community is
contracted into one node and the process repeats on the coarser graph. A final refinement reassigns individual airports.

See Blondel et al., "Fast unfolding of communities in large networks" (2008), and Hamann et al., "Distributed
graph clustering using modularity and map equation" (2018).
"""

import logging
import math
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.graph.links import PartitionedEdges
from kerbline.graph.model import RouteGraph, airport_code
from kerbline.operators.skew import fits_one_task, lookup_join
from kerbline.storage.scratch import Checkpoint, materialize

log = logging.getLogger(__name__)

_SWEEPS_PER_CHECKPOINT = 4
_MOVABLE_NODE_PERCENT = 60

# Sweeps stop when the estimated modularity gain of a sweep is at most this threshold. Coarsening stops when the
# maximum possible gain is at most this threshold, or the actual gain stays below it for several consecutive levels.
_MIN_GAIN = 0.01
_MAX_STALLED_LEVELS = 3

# Size of a node's id, degree and community.
_NODE_BYTES = 24


class _Level(PartitionedEdges):
    """An undirected graph stored as edges in both directions, each with its ``weight`` and its ``dst``'s ``degree``.

    A node's self-loop carries the internal edge weight of the community it represents. An edge's ``surplus``
    is an upper bound on how far its weight exceeds the weight expected from the degrees of its endpoints.
    """

    def __init__(self, links: DataFrame):
        super().__init__(
            links,
            weight=total("weight"),
            inside=total(F.expr("IF(src = dst, weight, 0)")),
            surplus=total(F.expr("IF(src = dst, 0, surplus)")),
            squares=total(
                F.expr("IF(src = dst, CAST(degree AS decimal(18, 0)) * degree, NULL)")
            ),
        )

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame) -> "_Level":
        symmetric = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "1L AS weight"
        ).where("src != dst")
        self_loops = nodes.selectExpr("node AS src", "node AS dst", "0L AS weight")
        links = materialize(symmetric.distinct().unionByName(self_loops))
        degrees = links.groupBy("dst").agg(F.sum("weight").alias("degree"))
        return cls(
            lookup_join(links, degrees, ["dst"]).withColumn("surplus", F.col("weight"))
        )

    @property
    def modularity(self) -> float:
        """Modularity of the communities this level's nodes represent. Exact arithmetic keeps it deterministic."""
        weight, inside, squares = (
            int(self.metrics[name]) for name in ("weight", "inside", "squares")
        )
        return (
            float(Fraction(inside, weight) - Fraction(squares, weight**2))
            if weight
            else 0.0
        )

    @property
    def headroom(self) -> float:
        """Upper bound on the modularity gain from merging nodes."""
        return self.metrics["surplus"] / self._total_weight

    @property
    def _total_weight(self) -> int:
        return max(1, self.metrics["weight"])

    def singletons(self) -> DataFrame:
        """Assign each ``node`` its own ``community``, whose ``volume`` (total degree) is the node's ``degree``."""
        return self.nodes().selectExpr(
            "node", "degree", "node AS community", "degree AS volume"
        )

    def improve(self, assignments: DataFrame, seed: str) -> Checkpoint:
        """Sweep the assignments until the gain is negligible, or stops decreasing because nodes are oscillating."""
        checkpoint, previous_gain = None, math.inf
        for first_sweep in count(step=_SWEEPS_PER_CHECKPOINT):
            for sweep in range(first_sweep, first_sweep + _SWEEPS_PER_CHECKPOINT):
                assignments = self.with_volumes(
                    self._sweep(assignments, f"{seed}, sweep {sweep}")
                )
            checkpoint = Checkpoint(
                assignments, gain=total(F.col("gain").cast("decimal(24,6)"))
            ).replacing(checkpoint)
            assignments = checkpoint.rows
            gain = 2 * float(checkpoint.metrics["gain"]) / self._total_weight
            if gain <= _MIN_GAIN or gain >= previous_gain:
                return checkpoint
            previous_gain = gain

    def contract(self, assignments: DataFrame) -> "_Level":
        """Build the next level by contracting each community into a single node."""
        outgoing = self.leaving(assignments).selectExpr(
            "community AS src", "volume AS src_degree", "dst", "weight"
        )
        dst_communities = assignments.selectExpr(
            "node AS dst", "community", "volume AS degree"
        )
        community_edges = (
            lookup_join(outgoing, dst_communities, ["dst"], hot=self.hubs)
            .groupBy("src", "src_degree", F.expr("community AS dst"), "degree")
            .agg(F.sum("weight").alias("weight"))
        )
        surplus = f"greatest(0, ceil(weight - double(src_degree) * degree / {self._total_weight})) AS surplus"
        return _Level(
            community_edges.selectExpr("src", "dst", "weight", "degree", surplus)
        )

    def with_volumes(self, assignments: DataFrame) -> DataFrame:
        """Add a ``volume`` column with the total degree of each node's community."""
        if fits_one_task(self.spark, self.metrics["nodes"] * _NODE_BYTES):
            return assignments.withColumn(
                "volume", F.sum("degree").over(Window.partitionBy("community"))
            )
        # A window processes each community in a single task, and on a large graph a community may not fit in one.
        stored = materialize(assignments)
        return lookup_join(
            stored,
            stored.groupBy("community").agg(F.sum("degree").alias("volume")),
            ["community"],
        )

    def _sweep(self, assignments: DataFrame, seed: str) -> DataFrame:
        is_movable = f"pmod(xxhash64(dst, '{seed}'), 100) < {_MOVABLE_NODE_PERCENT}"
        messages = self.leaving(assignments.drop("degree", "gain")).where(
            f"src = dst OR {is_movable}"
        )
        if not self.hubs:
            # Each node's messages fit in one task, so both aggregations can share a shuffle.
            messages = messages.repartition("dst")
        candidates = messages.groupBy("dst", "degree", "community", "volume").agg(
            F.expr("sum(IF(src = dst, 0, weight)) AS pull"),
            F.expr("bool_or(src = dst) AS is_own"),
        )
        gain = f"pull - double(degree) * (volume - IF(is_own, degree, 0)) / {self._total_weight}"
        best_community = F.expr(
            f"max(struct({gain}, is_own, community)).community AS community"
        )
        net_gain = F.expr(f"max({gain}) - max(IF(is_own, {gain}, NULL)) AS gain")
        return candidates.groupBy(F.expr("dst AS node"), "degree").agg(
            best_community, net_gain
        )


def _coarsen(base: _Level) -> tuple[Checkpoint, float]:
    """Merge communities level by level until convergence. Return the base nodes' assignments and their modularity."""
    level = base
    assignments = base.singletons().drop("volume")
    depth = stalled_levels = 0
    while level.headroom > _MIN_GAIN and stalled_levels < _MAX_STALLED_LEVELS:
        depth += 1
        merges = level.improve(level.singletons(), f"level {depth}").rows
        unused_level = coarser = level.contract(merges)
        log.info(
            "level %d: %d communities, modularity %.4f",
            depth,
            coarser.metrics["nodes"],
            coarser.modularity,
        )

        gain = coarser.modularity - level.modularity
        stalled_levels = stalled_levels + 1 if gain < _MIN_GAIN else 0
        if gain > 0:
            merged = lookup_join(
                assignments,
                merges.selectExpr("node AS community", "community AS merged"),
                ["community"],
            )
            assignments = merged.selectExpr("node", "degree", "merged AS community")
            unused_level, level = level, coarser
        if unused_level is not base:
            unused_level.release()
    if level is not base:
        level.release()
    return Checkpoint(base.with_volumes(assignments)), level.modularity


def louvain(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, float]:
    """Return each ``node`` with its ``community``, labelled by its lowest node id, and the overall modularity.

    Edge direction, parallel edges and self-loops are ignored. The result is deterministic.
    """
    with _Level.of(nodes, edges) as base:
        best, modularity = _coarsen(base)
        refined = base.improve(best.rows, "refinement")
        with base.contract(refined.rows) as refined_level:
            if refined_level.modularity > modularity:
                best, modularity = refined, refined_level.modularity
    assignments = best.read(nodes.sparkSession)
    labels = assignments.groupBy("community").agg(F.min("node").alias("name"))
    return (
        lookup_join(assignments, labels, ["community"]).selectExpr(
            "node", "name AS community"
        ),
        modularity,
    )


def detect_communities(graph: RouteGraph) -> DataFrame:
    """Return ``iata``, ``community`` and ``modularity`` for every airport in the graph."""
    assignments, modularity = louvain(graph.ids(), graph.arcs())
    return assignments.select(
        airport_code("node").alias("iata"),
        airport_code("community").alias("community"),
        F.lit(modularity).alias("modularity"),
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to a community of densely connected airports and report the overall modularity."""
    return detect_communities(RouteGraph.read(spark, data_dir))


def community_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each community's airports by country, with one row per community and country.

    A community with several ``countries`` crosses borders. The two share columns distinguish a community's
    core countries from those that only contribute an occasional airport.
    """
    graph = RouteGraph.read(spark, data_dir)
    # Wrap the country in a struct to make the join null-safe.
    members = graph.described(detect_communities(graph), "country").withColumn(
        "land", F.struct("country")
    )
    counts = materialize(
        members.groupBy("community", "land").agg(F.count("*").alias("airports"))
    )
    communities = counts.groupBy("community").agg(
        F.sum("airports").alias("community_airports"),
        F.count("land.country").alias("countries"),
    )
    countries = counts.groupBy("land").agg(F.sum("airports").alias("country_airports"))
    return lookup_join(
        lookup_join(counts, communities, ["community"]),
        countries,
        ["land"],
        like=counts,
    ).selectExpr(
        "community",
        "land.country",
        "airports",
        "community_airports",
        "countries",
        "airports / community_airports AS share_of_community",
        "airports / country_airports AS share_of_country",
    )
