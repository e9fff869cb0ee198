"""Exact cosine similarity search for near-duplicate embeddings, using a forest of cover trees.

Vectors are deduplicated, then partitioned into cells around well-separated centres, which form the top level of the
tree. Each cell holds one or more trees of bounded size. Cell pairs are pruned by their covering radii before any
vector is replicated. Trees are then shuffled in groups of bounded size: one task traverses all remaining tree pairs
from two groups, so a tree is replicated once per group it is compared with, rather than once per tree.

How much is pruned depends on the data. Clustered embeddings cost far less than an all-pairs comparison; no exact
method achieves that for uniformly distributed directions in high dimensions.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import make_struct_array
from kerbline.llm.components import connected_components, find_component_roots
from kerbline.llm.cover_tree import (
    MARGIN,
    CoverTree,
    DualTreeTraversal,
    build_cover_tree,
    cosine_to_distance,
    normalise_vectors,
)
from kerbline.llm.frames import CountedCheckpoint, bounded_sample
from kerbline.operators.keyed import union_all
from kerbline.operators.skew import lookup_join
from kerbline.session import total_cores, shuffle_partitions
from kerbline.sources.literals import literal_rows
from kerbline.storage.scratch import Checkpoint, materialize
from kerbline.storage.shipping import ship_library

# Cell pairs are broadcast, so the number of cells is capped. Their centres come from a bounded sample,
# which affects only how the work is partitioned.
MAX_CELLS = 512
_SAMPLE_VECTORS = 8 * MAX_CELLS
_SAMPLE_VALUES = 1 << 22

MAX_TREE_VECTORS = 4096
_MAX_TREE_VALUES = 1 << 21

# Approximate limit on the values a tree group holds in memory, including each vector's per-level index data.
_MAX_TREE_GROUP_VALUES = 1 << 23
_LEVEL_VALUES = 64
_TILES_PER_CORE = 2


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    tree_vectors: int = MAX_TREE_VECTORS,
) -> DataFrame:
    """Return each row's integer key, ``n_links`` to other rows, ``component_id`` (smallest reachable key) and ``kept``.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. A row has no links and
    is kept if its key or vector is null, or the vector is empty, zero or holds a null or non-finite value. Vectors of
    different dimensions are not linked. Duplicate rows are linked to each other, and rows with the same key share a
    component. Empty input returns no rows, and other columns are ignored.
    """
    rows = _nullify_invalid_vectors(vectors, key, vector)
    distinct = _deduplicate_vectors(rows)

    def summarise_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _summarise_matches(pair, ranges)
            for pair, ranges in _traverse_tile(tile, threshold)
        )

    tiles = _build_tiles(distinct, threshold, tree_vectors).groupBy("task", "tile")
    matches = materialize(
        tiles.applyInArrow(
            summarise_tile, "node bigint, reached bigint, id bigint, component bigint"
        )
    )
    counts = materialize(_join_matches_to_rows(rows, distinct.rows, matches))
    components = connected_components(counts.unionByName(matches.drop("node")))
    return lookup_join(counts.drop("component"), components, ["id"], "left").select(
        F.col("id").alias(key),
        F.coalesce(F.col("reached") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    tree_vectors: int = MAX_TREE_VECTORS,
) -> DataFrame:
    """Return the links found by :func:`find_similar_vectors` as ``(left_ids, right_ids)`` blocks.

    Every left id is linked to every right id, so a dense cluster needs few rows. Identical vectors appear once,
    under their smallest key. A pair may appear in both orders, and a vector may be paired with itself.
    """

    def build_blocks(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _build_pair_blocks(pair, ranges)
            for pair, ranges in _traverse_tile(tile, threshold)
        )

    tiles = _build_tiles(
        _deduplicate_vectors(_nullify_invalid_vectors(vectors, key, vector)),
        threshold,
        tree_vectors,
    ).groupBy("task", "tile")
    return tiles.applyInArrow(
        build_blocks, "left_ids array<bigint>, right_ids array<bigint>"
    )


def _nullify_invalid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``(id, vector)`` rows, replacing vectors that cannot be linked with null."""
    is_float32 = vectors.select(vector).dtypes[0][1] == "array<float>"
    values = F.col(vector).cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.isnotnull(key) & is_finite & F.exists(values, lambda value: value != 0)
    return vectors.select(
        F.col(key).cast("bigint").alias("id"), F.when(is_valid, values).alias("vector")
    )


def _deduplicate_vectors(rows: DataFrame) -> CountedCheckpoint:
    groups = rows.where(F.isnotnull("vector")).groupBy("vector")
    distinct = groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    return CountedCheckpoint(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )


def _join_matches_to_rows(
    rows: DataFrame, distinct: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each row's ``id``, match count (``reached``) and, if matched, its vector's smallest id as ``component``.

    A vector that occurs once already carries its row's id, so only duplicated vectors need a lookup.
    """
    totals = (
        union_all(
            [
                distinct.select("node", "id", "copies"),
                matches.select("node", "id", "reached"),
            ],
            fill=True,
        )
        .groupBy("node", "id")
        .agg(F.max("copies").alias("copies"), F.sum("reached").alias("reached"))
        .withColumn("component", F.when(F.isnotnull("reached"), F.col("id")))
    )
    # Arrays are slow to sort. With a hash as the first join key, they are compared only when the hashes are equal.
    join_keys = F.xxhash64("vector").alias("hash"), "vector"
    duplicates = totals.join(
        distinct.where("copies > 1").drop("copies"), ["node", "id"]
    )
    vector_lookup = duplicates.select(*join_keys, "copies", "reached", "component")
    joined = lookup_join(
        rows.select(*join_keys, "id"), vector_lookup, ["hash", "vector"], "left"
    )
    duplicate_or_invalid = joined.where("copies > 1 OR vector IS NULL").select(
        "id", "reached", "component"
    )
    return (
        totals.where("copies = 1")
        .select(duplicate_or_invalid.columns)
        .unionByName(duplicate_or_invalid)
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, normalise_vectors(
            vectors.take(indices).flatten().to_numpy().reshape(-1, length)
        )


def _select_centres(
    distinct: CountedCheckpoint, tree_vectors: int
) -> dict[int, np.ndarray]:
    """Select centres for each vector dimension by farthest-first traversal, as in a cover tree's top levels."""
    target_cells = min(MAX_CELLS, math.ceil(1.25 * distinct.count / tree_vectors))
    sample = bounded_sample(
        distinct.rows.select("vector"),
        F.size("vector"),
        _SAMPLE_VECTORS,
        _SAMPLE_VALUES,
    )
    vectors = sample.toArrow()["vector"].combine_chunks()
    centres = {}
    for _, unit_vectors in _group_by_dimension(vectors):
        selected = []
        max_cosines = np.full(len(unit_vectors), -np.inf)
        for _ in range(target_cells * len(unit_vectors) // len(vectors)):
            selected.append(max_cosines.argmin())
            max_cosines = np.maximum(
                max_cosines, unit_vectors @ unit_vectors[selected[-1]]
            )
        if selected:
            centres[unit_vectors.shape[1]] = unit_vectors[selected]
    return centres


def _assign_nearest_centre(
    centres: dict[int, np.ndarray], vectors: pa.ListArray
) -> pa.StructArray:
    """Assign each vector to its nearest centre, or to centre 0 at maximum distance if its dimension has none."""
    centre = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), 2.0)
    for indices, unit_vectors in _group_by_dimension(vectors):
        if unit_vectors.shape[1] in centres:
            cosines = unit_vectors @ centres[unit_vectors.shape[1]].T
            centre[indices], distance[indices] = cosines.argmax(
                axis=1
            ), cosine_to_distance(cosines.max(axis=1))
    return make_struct_array(
        length=vectors.value_lengths(), centre=centre, distance=distance
    )


def _tree_size(length: int, tree_vectors: int) -> int:
    return max(1, min(tree_vectors, _MAX_TREE_VALUES // length))


def _tree_group_size(
    tree_count: int, lengths: Iterable[int], tree_vectors: int, tasks: int
) -> int:
    """Return the largest group size that fits in memory and leaves enough group pairs to occupy every task."""
    limits = (
        _MAX_TREE_GROUP_VALUES
        // (_tree_size(length, tree_vectors) * (length + _LEVEL_VALUES))
        for length in lengths
    )
    return max(
        1,
        min([math.ceil(tree_count / math.sqrt(2 * _TILES_PER_CORE * tasks)), *limits]),
    )


def _plan_cells(
    cells: Iterable[tuple],
    centres: dict[int, np.ndarray],
    max_distance: float,
    tree_vectors: int,
) -> Iterator[tuple[int, int, dict, list[dict]]]:
    """Assign each cell a range of tree ids, and list the ranges of this and earlier cells that may hold a match."""
    seen, next_tree = defaultdict(list), 0
    for length, centre, count, radius in sorted(cells):
        tree_range = {
            "first": next_tree,
            "count": math.ceil(count / _tree_size(length, tree_vectors)),
        }
        next_tree += tree_range["count"]
        seen[length].append((centre, radius, tree_range))
        distances = (
            cosine_to_distance(centres[length] @ centres[length][centre])
            if length in centres
            else [0]
        )
        candidates = [
            trees
            for i, r, trees in seen[length]
            if distances[i] - radius - r <= max_distance + MARGIN
        ]
        yield length, centre, tree_range, candidates


def _build_tiles(
    distinct: CountedCheckpoint, threshold: float, tree_vectors: int
) -> DataFrame:
    """Return the trees for each ``tile`` (a pair of tree groups), with the ``partners`` to compare them against."""
    spark = distinct.rows.sparkSession
    ship_library(spark)
    centres = _select_centres(distinct, tree_vectors)

    @F.arrow_udf("length int, centre int, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return _assign_nearest_centre(centres, vectors)

    assigned = Checkpoint(
        distinct.rows.withColumn("cell", assign_cell("vector")).select(
            *distinct.rows.columns, "cell.*"
        )
    )
    cell_stats = (
        assigned.rows.groupBy("length", "centre")
        .agg(F.count("*"), F.max("distance"))
        .collect()
    )
    range_type = "struct<first bigint, count bigint>"
    plan = list(
        _plan_cells(cell_stats, centres, cosine_to_distance(threshold), tree_vectors)
    )
    cells = literal_rows(
        spark,
        plan,
        f"length int, centre int, own {range_type}, near array<{range_type}>",
    )
    members = assigned.rows.join(
        F.broadcast(cells.drop("near")), ["length", "centre"]
    ).withColumn(
        "tree", F.col("own.first") + F.pmod(F.xxhash64("vector"), F.col("own.count"))
    )
    fields = f"node array<bigint>, id array<bigint>, copies array<bigint>, vector {dict(members.dtypes)['vector']}"
    by_tree = members.repartition(shuffle_partitions(spark), "tree").groupBy("tree")
    trees = by_tree.applyInArrow(
        _build_tree_row,
        f"tree bigint, length int, centre int, {fields}, first_level array<tinyint>",
    )
    stored_trees = Checkpoint(trees).replacing(assigned).rows

    pairs = (
        stored_trees.join(F.broadcast(cells.drop("own")), ["length", "centre"])
        .select(F.col("tree").alias("right"), F.inline("near"))
        .select(
            "right",
            F.expr("explode(sequence(first, least(right, first + count - 1))) AS left"),
        )
    )
    tree_count = sum(tree_range["count"] for _, _, tree_range, _ in plan)
    lengths = {cell.length for cell in cell_stats}
    tile_trees = _assign_trees_to_tiles(
        pairs, _tree_group_size(tree_count, lengths, tree_vectors, total_cores(spark))
    )
    num_partitions = shuffle_partitions(spark)
    tiles = tile_trees.join(stored_trees, "tree").withColumn(
        "task", (F.col("tile") % num_partitions).cast("int")
    )
    return tiles.repartitionById(num_partitions, "task")


def _assign_trees_to_tiles(pairs: DataFrame, grove_size: int) -> DataFrame:
    """Convert tree pairs ``left <= right`` to one row per tile and tree. Each pair is listed under its right tree."""
    left_group, right_group = (
        F.expr(f"`{side}` div {grove_size}") for side in ("left", "right")
    )
    tile = F.shiftright(right_group * (right_group + 1), 1) + left_group
    endpoints = pairs.select(
        tile.alias("tile"),
        F.expr("stack(2, `right`, `left`, `left`, NULL) AS (tree, partner)"),
    )
    return endpoints.groupBy("tile", "tree").agg(
        F.collect_list("partner").alias("partners")
    )


def _build_tree_row(members: pa.Table) -> pa.Table:
    """Build a cover tree and serialise it as a single row."""
    vectors = (
        members["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(members.num_rows, -1)
    )
    order, first_level = build_cover_tree(vectors)
    arrays = {
        name: members[name].to_numpy()[order] for name in ("node", "id", "copies")
    }
    arrays |= {"vector": vectors[order].ravel(), "first_level": first_level}
    return pa.table(
        {name: members[name][:1] for name in ("tree", "length", "centre")}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _traverse_tile(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[pa.Table, Iterator[np.ndarray]]]:
    """Yield each tree pair in a tile, as one or two rows, with its matching ranges."""
    trees = [
        CoverTree(
            vector.values.to_numpy().reshape(len(levels), -1), levels.values.to_numpy()
        )
        for vector, levels in zip(tile["vector"], tile["first_level"], strict=True)
    ]
    row_by_tree = {tree: row for row, tree in enumerate(tile["tree"].to_pylist())}
    members = tile.select(["node", "id", "copies"]).combine_chunks()
    for row_index, partners in enumerate(tile["partners"].to_pylist()):
        for partner in partners:
            rows = sorted({row_index, row_by_tree[partner]})
            yield members.take(rows), _find_matching_ranges(
                [trees[row] for row in rows], threshold
            )


def _find_matching_ranges(
    trees: Sequence[CoverTree], threshold: float
) -> Iterator[np.ndarray]:
    """Yield the matching ranges of one or two trees, offsetting the second tree's indices by the size of the first."""
    offset = (len(trees) - 1) * len(trees[0].norms) * np.array([[0], [0], [1], [1]])
    return (
        np.stack(ranges) + offset
        for ranges in DualTreeTraversal(trees[0], trees[-1], threshold)
    )


def _flatten_column(pair: pa.Table, name: str) -> np.ndarray:
    return pair[name].combine_chunks().flatten().to_numpy()


def _build_pair_blocks(
    pair: pa.Table, matching_ranges: Iterable[np.ndarray]
) -> pa.Table:
    ids = _flatten_column(pair, "id")
    blocks = [block for ranges in matching_ranges for block in ranges.T]
    sides = {
        "left_ids": [ids[a:b] for a, b, _, _ in blocks],
        "right_ids": [ids[c:d] for _, _, c, d in blocks],
    }
    return pa.table(
        {name: pa.array(side, pa.list_(pa.int64())) for name, side in sides.items()}
    )


def _summarise_matches(
    pair: pa.Table, matching_ranges: Iterable[np.ndarray]
) -> pa.Table:
    """Return each matched vector's count of matching rows (``reached``, including its own) and a spanning edge."""
    ids = _flatten_column(pair, "id")
    row_offsets = np.cumsum(np.append(0, _flatten_column(pair, "copies")))
    count_deltas = np.zeros(len(ids) + 1, np.int64)
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    roots = np.arange(len(ids))
    for ranges in matching_ranges:
        # A tree paired with itself already yields both orders of every pair.
        for start, end, other_start, other_end in (ranges, ranges[[2, 3, 0, 1]])[
            : pair.num_rows
        ]:
            np.add.at(
                count_deltas, start, row_offsets[other_end] - row_offsets[other_start]
            )
            np.add.at(
                count_deltas, end, row_offsets[other_start] - row_offsets[other_end]
            )
            np.add.at(link_deltas, start + 1, 1)
            np.add.at(link_deltas, end, -1)
        roots = find_component_roots(len(ids), roots[ranges[0]], roots[ranges[2]])[
            roots
        ]
    linked_to_previous = np.flatnonzero(np.cumsum(link_deltas))
    roots = find_component_roots(
        len(ids), roots[linked_to_previous], roots[linked_to_previous - 1]
    )[roots]
    counts = np.cumsum(count_deltas[:-1])
    summary = pa.table(
        {
            "node": _flatten_column(pair, "node"),
            "reached": counts,
            "id": ids,
            "component": ids[roots],
        }
    )
    return summary.filter(counts > 0)
