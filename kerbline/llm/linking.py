"""Compute connected components of similar items within groups, without enumerating any group's pairs.

Items are compared in tiles of bounded size, and each tile emits only a spanning forest of its matches. The first pass
is linear: each item is assigned to one cluster (the ``team`` column), and large clusters are split into blocks that
share a few anchors. This connects almost all of a set of near duplicates, however large. The second pass makes the
result exact: if a group still spans several components, items outside the largest are compared with all the others.
A group with many such items is oversized, and the caller can filter its candidates first.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import iter_sorted_groups
from kerbline.llm.components import EDGE_SCHEMA, connected_components
from kerbline.llm.frames import CountedCheckpoint, broadcast_or_salted_join
from kerbline.session import shuffle_partitions
from kerbline.storage.scratch import Checkpoint, materialize
from kerbline.storage.shipping import ship_library

# Takes a tile's payloads and returns a function that tests one item for similarity against an array of others.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Takes the members (group, id, component, main) of oversized groups and the payloads. Drops members that need no
# comparison, or reassigns them to another component.
CandidateFilter = Callable[[DataFrame, DataFrame], DataFrame]

_ANCHORS_PER_CLUSTER = 8
_MAX_UNLINKED_BLOCKS = 4


def link_within_groups(
    members: CountedCheckpoint,
    payloads: DataFrame,
    comparer: Comparer,
    block_weight: int,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``(id, component)`` for each item connected to a smaller id, where ``component`` is the smallest such id.

    ``members`` is ``(group, id, weight)``, where an item may be in several groups; ``payloads`` is ``(id, payload)``.
    Every similar pair that shares a group ends up in one component, and edges come only from similar pairs and
    ``candidate_filter``. A tile's total weight is at most about twice ``block_weight``.
    """
    spark = payloads.sparkSession
    ship_library(spark)
    items = CountedCheckpoint(_assign_home_clusters(members))
    item_payloads = Checkpoint(
        broadcast_or_salted_join(
            payloads, items.rows, "id", "semi", at_most=items.count
        )
    )

    def compare_tiles(tile_members: DataFrame) -> DataFrame:
        tiles = CountedCheckpoint(tile_members)
        with_payloads = broadcast_or_salted_join(
            item_payloads.rows, tiles.rows, "id", at_most=tiles.count
        )
        partitioned = with_payloads.repartition(
            shuffle_partitions(spark), "tile"
        ).sortWithinPartitions("tile", "id")
        return partitioned.mapInArrow(partial(_link_tiles, comparer), EDGE_SCHEMA)

    assignments = _assign_blocks(items, block_weight)
    components = connected_components(compare_tiles(_cluster_tiles(assignments)))
    state = _progress(members, assignments, components, items.count)
    is_oversized = F.col("loose_blocks") > _MAX_UNLINKED_BLOCKS
    unresolved = CountedCheckpoint(
        _unresolved_groups(state, block_weight), crowded=F.count_if(is_oversized)
    )
    if candidate_filter and unresolved.metrics["crowded"]:
        pending = broadcast_or_salted_join(
            state, unresolved.rows, "group", at_most=unresolved.count
        )
        filtered = candidate_filter(
            pending.where(is_oversized), item_payloads.rows
        ).unionByName(pending.where(~is_oversized))
        state = materialize(filtered.select(state.columns))
        components = connected_components(
            components.unionByName(state.select("id", "component"))
        )
        unresolved = CountedCheckpoint(_unresolved_groups(state, block_weight))
    if unresolved.count:
        remaining_edges = compare_tiles(
            _remaining_tiles(
                broadcast_or_salted_join(
                    state, unresolved.rows, "group", at_most=unresolved.count
                )
            )
        )
        components = connected_components(components.unionByName(remaining_edges))
    item_payloads.release()
    return components


def _assign_home_clusters(members: CountedCheckpoint) -> DataFrame:
    """Return each item's ``home`` cluster (the smallest id in any of its groups) and whether it ``leads`` a group."""
    leaders = members.rows.groupBy("group").agg(F.min("id").alias("leader"))
    by_item = broadcast_or_salted_join(
        members.rows, leaders, "group", at_most=members.count
    ).groupBy("id")
    is_leader = F.bool_or(F.col("id") == F.col("leader"))
    return by_item.agg(
        F.min("leader").alias("home"),
        is_leader.alias("leads"),
        F.max("weight").alias("weight"),
    )


def _assign_blocks(items: CountedCheckpoint, block_weight: int) -> DataFrame:
    """Assign each item a ``block`` in its home cluster and in the cluster it leads, if any."""
    clusters = F.array_distinct(
        F.array("home", F.when(F.col("leads"), F.col("id")).otherwise(F.col("home")))
    )
    assignments = items.rows.withColumn("team", F.explode(clusters))
    num_blocks = _block_count(F.sum("weight"), block_weight)
    sizes = assignments.groupBy("team").agg(
        F.count("*").alias("size"), num_blocks.alias("blocks")
    )
    return broadcast_or_salted_join(
        assignments, sizes, "team", at_most=items.count
    ).withColumn("block", _hash_bucket("blocks"))


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _hash_bucket(num_buckets_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.col(num_buckets_col))


def _cluster_tiles(assignments: DataFrame) -> DataFrame:
    is_anchor = (F.col("id") == F.col("team")) | (
        _hash_bucket("size", seed=1) < _ANCHORS_PER_CLUSTER
    )
    target_blocks = F.when(
        is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("block"))
    tile_members = assignments.where(F.col("size") > 1).withColumn(
        "visited", F.explode(target_blocks)
    )
    return tile_members.select(
        F.xxhash64("team", "visited").alias("tile"),
        "id",
        F.col("id").alias("component"),
    )


def _progress(
    members: CountedCheckpoint,
    assignments: DataFrame,
    components: DataFrame,
    num_items: int,
) -> DataFrame:
    """Join each member to the block it was compared in and its current component."""
    home_blocks = assignments.where(F.col("team") == F.col("home")).select(
        "id", "team", "block"
    )
    joined = broadcast_or_salted_join(
        home_blocks, components, "id", "left", at_most=num_items
    )
    return broadcast_or_salted_join(
        members.rows,
        joined.withColumn("component", F.coalesce("component", "id")),
        "id",
        at_most=num_items,
    )


def _unresolved_groups(state: DataFrame, block_weight: int) -> DataFrame:
    """Return groups that span several components and were not compared in one block, with their ``main`` component."""
    component_stats = state.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"),
        *(F.min(name).alias(f"min_{name}") for name in ("team", "block")),
        *(F.max(name).alias(f"max_{name}") for name in ("team", "block")),
    )
    in_same_block = (F.min("min_team") == F.max("max_team")) & (
        F.min("min_block") == F.max("max_block")
    )
    groups = component_stats.groupBy("group").agg(
        ((F.count("*") == 1) | in_same_block).alias("settled"),
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        _block_count(F.max("weight"), block_weight).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), block_weight).alias(
            "loose_blocks"
        ),
    )
    return groups.where("NOT settled").drop("settled")


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group where at least one is outside the main component."""
    is_main = F.col("component") == F.col("main")
    unlinked_blocks = F.col("loose_blocks")
    main_blocks = F.col("main_blocks")
    assignments = members.withColumn(
        "own",
        F.when(is_main, unlinked_blocks + _hash_bucket("main_blocks")).otherwise(
            _hash_bucket("loose_blocks")
        ),
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, unlinked_blocks).otherwise(unlinked_blocks + main_blocks) - 1,
    )
    paired = assignments.withColumn("partner", F.explode(other_blocks)).where(
        F.col("own") != F.col("partner")
    )
    tile = F.xxhash64("group", F.least("own", "partner"), F.greatest("own", "partner"))
    return paired.select(tile.alias("tile"), "id", "component")


def _link_tiles(
    comparer: Comparer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, "tile"):
        components, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        if len(components) > 1 and (
            edges := _spanning_links(labels, comparer(tile["payload"]))
        ):
            src, dst = components[np.array(edges).T]
            yield pa.record_batch({"id": src, "component": dst})


def _spanning_links(
    labels: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Return label pairs connecting all similar items. Visit small components first; a large one is never traversed."""
    edges, pending = [], np.arange(len(labels))
    while True:
        sizes = np.bincount(labels[pending])[labels[pending]]
        if sizes[0] == len(pending):
            return edges
        item = pending[sizes.argmin()]
        item_label, pending = labels[item], pending[pending != item]
        others = pending[labels[pending] != item_label]
        matched_labels = np.unique(labels[others[is_similar(item, others)]])
        if len(matched_labels):
            edges += [(label, item_label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = item_label
