"""Compute connected components from an edge list of integer vertex ids."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import CountedCheckpoint
from kerbline.operators.skew import lookup_join
from kerbline.storage.scratch import Checkpoint
from kerbline.storage.shipping import ship_library

EDGE_SCHEMA = "id bigint, component bigint"

# Target number of edges for each task to contract. Controls parallelism and does not affect the result.
EDGES_PER_TASK_SETTING = "spark.kerbline.llm.linksPerTask"
_DEFAULT_EDGES_PER_TASK = 500_000
_MAX_EDGES_IN_MEMORY = 2 * _DEFAULT_EDGES_PER_TASK


def find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [
            batch[name].to_numpy()
            for name in ("id", "component")
            for batch in edge_batches
        ]
    )
    ids, vertex_indices = np.unique(endpoints, return_inverse=True)
    roots = ids[find_component_roots(len(ids), *np.split(vertex_indices, 2))]
    return pa.record_batch({"id": ids[ids != roots], "component": roots[ids != roots]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, each rooted at its smallest id, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``(id, component)`` edges, return one row per non-root vertex with the smallest id in its component.

    Each iteration contracts edges within partitions, then redirects each edge to its target's smallest parent (pointer
    jumping). Edges are partitioned by their larger endpoint and the join is salted to avoid skew from a giant component.
    """
    spark = edges_df.sparkSession
    ship_library(spark)
    edges_per_task = min(
        _MAX_EDGES_IN_MEMORY,
        int(spark.conf.get(EDGES_PER_TASK_SETTING, str(_DEFAULT_EDGES_PER_TASK))),
    )
    edges = CountedCheckpoint(
        edges_df.select("id", "component").where(F.col("id") != F.col("component"))
    )
    while (num_partitions := math.ceil(edges.count / edges_per_task)) > 1:
        contracted_df = edges.rows.select("id", "component").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
        star_edges = Checkpoint(
            contracted_df.repartition(num_partitions, "id").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        ).replacing(edges)
        min_parents_df = star_edges.rows.groupBy("id").agg(
            F.min("component").alias("up"), F.count("*").alias("targets")
        )
        parents = Checkpoint(min_parents_df, forks=F.count_if(F.col("targets") > 1))
        parent_lookup_df = parents.rows.select(F.col("id").alias("component"), "up")
        redirected_df = lookup_join(
            star_edges.rows, parent_lookup_df, ["component"], "left"
        ).select(
            "id",
            F.coalesce("up", "component").alias("component"),
            F.isnotnull("up").alias("moved"),
        )
        edges = (
            CountedCheckpoint(redirected_df, moves=F.count_if("moved"))
            .replacing(star_edges)
            .replacing(parents)
        )
        if not parents.metrics["forks"] and not edges.metrics["moves"]:
            return edges.rows.drop("moved")
    return (
        Checkpoint(edges.rows.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA))
        .replacing(edges)
        .rows
    )
