"""Exact set union cardinality per group, without joining each group to every member of the sets it references.

Sets are encoded as bitmaps, with each row (a ``word``) representing up to 64 members. Light sets are joined to
their groups in that form. A large set referenced by many groups would still cause a join explosion, so these
heavy sets are broadcast as complete bitmaps and each group's row stores only their indices.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.numbering import with_row_number
from kerbline.operators.ranking import top
from kerbline.operators.skew import SALT, HotKeys, lookup_join
from kerbline.plans.sizes import fits_broadcast
from kerbline.session import shuffle_partitions
from kerbline.storage.scratch import Checkpoint, materialize

# A set is heavy if joining its bitmap words to every referencing group would produce at least this many rows.
HEAVY_ROWS = 200_000

# Cap the broadcast by set count and total size (32 MB). Heavy sets beyond the cap are joined like light sets.
_MAX_HEAVY_SETS = 4096
_MAX_HEAVY_WORDS = 1 << 22


def union_sizes(
    refs: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    set_keys: Sequence[str],
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Return the ``size`` of the union of the sets each group references. Groups with an empty union are omitted.

    ``refs`` maps groups (identified by ``keys``) to sets (identified by ``set_keys``). ``members`` contains
    ``set_keys`` and an ``item`` column. Both inputs are read several times, so they should be materialized.
    """
    keys, set_keys = list(keys), list(set_keys)
    checkpoint = Checkpoint(
        _to_bitmap_words(members, set_keys, heavy_rows), last=F.max("word")
    )
    words = checkpoint.rows
    num_words = (checkpoint.metrics["last"] or 0) + 1
    limit = min(_MAX_HEAVY_SETS, _MAX_HEAVY_WORDS // num_words)
    heavy_sets = Checkpoint(
        _select_heavy_sets(refs, words, set_keys, heavy_rows, limit), count=F.count("*")
    )
    if not heavy_sets.metrics["count"]:
        return _sizes(_union_bitmap_words(refs, words, keys, set_keys), keys)

    heavy_ids = F.broadcast(heavy_sets.rows)
    size_udf = _union_size_udf(
        _broadcast_bitmaps(
            words.join(heavy_ids, set_keys), heavy_sets.metrics["count"], num_words
        )
    )
    heavy_refs = (
        refs.join(heavy_ids, set_keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("number")).alias("heavy"))
    )
    heavy_groups = materialize(heavy_refs)
    light_refs = refs.join(heavy_ids, set_keys, "anti")

    def union_light_sets(how: str) -> DataFrame:
        return _union_bitmap_words(
            lookup_join(light_refs, heavy_groups, keys, how, like=refs),
            words,
            keys,
            set_keys,
        )

    light_df = (
        union_light_sets("semi")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("word", "bits")).alias("own"))
    )
    size = size_udf("heavy", "own.word", "own.bits").alias("size")
    return (
        heavy_groups.join(light_df, keys, "left")
        .select(*keys, size)
        .unionByName(_sizes(union_light_sets("anti"), keys))
    )


def _to_bitmap_words(
    members: DataFrame, set_keys: Sequence[str], heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Encode each set as non-zero 64-bit words. Items in a set get nearby bit positions to keep the words dense."""
    item_ids = with_row_number(
        _assign_locality_groups(members, set_keys, heavy_rows),
        ["near", "item"],
        "number",
    )
    return (
        lookup_join(members, item_ids.drop("near"), ["item"])
        .groupBy(*set_keys, F.expr("number div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
    )


def _assign_locality_groups(
    members: DataFrame, set_keys: Sequence[str], heavy_rows: int
) -> DataFrame:
    """Assign each item a set to cluster with (``near``), preferring the largest because it saves the most words.

    A set gets the lowest priority if it would be heavy when referenced by as many groups as it has items. Such a set
    is likely to be broadcast in full, and clustering by it would only fragment the other sets' bitmaps.
    """
    if fits_broadcast(members):
        # Bitmaps this small are joined without a shuffle, so computing set sizes would cost more than it saves.
        return members.groupBy("item").agg(F.min(set_keys[0]).alias("near"))
    hot_keys = HotKeys.find(members, set_keys)
    estimated_size = F.count("*").over(
        Window.partitionBy(*set_keys, SALT)
    ) * hot_keys.salts(set_keys)
    sized_df = hot_keys.salt(members, set_keys).withColumn("_size", estimated_size)
    priority = F.when(F.pow("_size", 2) < heavy_rows, F.col("_size")).otherwise(0)
    return materialize(
        sized_df.groupBy("item").agg(
            F.max(F.struct(priority, set_keys[0]))[set_keys[0]].alias("near")
        )
    )


def _select_heavy_sets(
    refs: DataFrame,
    words: DataFrame,
    set_keys: Sequence[str],
    heavy_rows: int,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` heavy sets by join output size, each with a zero-based index in ``number``."""
    tagged_df = refs.selectExpr(*set_keys, "true AS picked").unionByName(
        words.selectExpr(*set_keys, "false AS picked")
    )
    join_sizes = tagged_df.groupBy(*set_keys).agg(
        F.expr("double(count_if(picked)) * count_if(NOT picked)").alias("rows")
    )
    top_sets = top(
        join_sizes.where(F.col("rows") >= heavy_rows),
        limit,
        [F.desc("rows"), *set_keys],
    )
    return top_sets.selectExpr(*set_keys, "place - 1 AS number")


def _union_bitmap_words(
    refs: DataFrame, words: DataFrame, keys: Sequence[str], set_keys: Sequence[str]
) -> DataFrame:
    if fits_broadcast(words):
        # Each group's joined rows fit in one task, so repartition before the join to avoid shuffling its output.
        refs = refs.repartition(shuffle_partitions(refs.sparkSession), *keys)
    return (
        lookup_join(refs, words, set_keys)
        .groupBy(*keys, "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def _sizes(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    return words.groupBy(*keys).agg(F.sum(F.bit_count("bits")).alias("size"))


def _broadcast_bitmaps(words: DataFrame, num_sets: int, num_words: int) -> Broadcast:
    """Broadcast a bitmap matrix with one row per heavy set ``number`` and one column per ``word``."""
    set_indices, word_indices, bits = (
        column.to_numpy() for column in words.select("number", "word", "bits").toArrow()
    )
    bitmaps = np.zeros((num_sets, num_words), np.uint64)
    bitmaps[set_indices, word_indices] = bits.view(np.uint64)
    return words.sparkSession.sparkContext.broadcast(bitmaps)


def _union_size_udf(bitmaps: Broadcast) -> Callable[..., Column]:
    """Build a UDF that counts the distinct items in a group's heavy sets and light-set bitmap words.

    The heavy-set union is computed once per distinct combination of heavy sets in a batch.
    """

    @F.arrow_udf("bigint")
    def compute_sizes(heavy_ids: pa.Array, words: pa.Array, bits: pa.Array) -> pa.Array:
        combination_ids = (
            pc.binary_join(heavy_ids.cast(pa.list_(pa.string())), ",")
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.zeros(len(heavy_ids), np.int64)
        for row_indices in np.split(
            np.argsort(combination_ids), np.cumsum(np.bincount(combination_ids))[:-1]
        ):
            heavy_union = np.bitwise_or.reduce(
                bitmaps.value[heavy_ids[row_indices[0]].as_py()]
            )
            light_words = words.take(row_indices)
            light_bits = bits.take(row_indices).flatten().to_numpy().view(np.uint64)
            light_only_counts = np.bitwise_count(
                light_bits & ~heavy_union[light_words.flatten().to_numpy()]
            )
            counts[row_indices] = np.bitwise_count(heavy_union).sum()
            np.add.at(
                counts,
                row_indices[light_words.value_parent_indices().to_numpy()],
                light_only_counts,
            )
        return pa.array(counts)

    return compute_sizes
