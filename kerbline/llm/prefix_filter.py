"""Prefix filtering: prune documents that cannot match any other, with no false negatives or pairwise comparisons.

Each document's shingles are sorted in a global order, rarest first. Two sets that meet the similarity threshold must
then share a shingle in their prefixes (Xiao, Wang, Lin and Yu, 2008). Pages that only have a template in common start
with their own rare shingles, so their prefixes are disjoint no matter how many pages use the template.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import lists, make_text_udf
from kerbline.llm.shingles import ShingleSets
from kerbline.operators.skew import lookup_join
from kerbline.storage.scratch import Checkpoint


def possible_matches(
    width: int, threshold: Fraction, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``members`` (group, id, component) that may match a member of another component in their group.

    A match has a similarity of at least ``threshold``. ``texts`` holds one or more texts per id in ``payload``.
    """
    hash_udf = make_text_udf(
        members.sparkSession, partial(_shingle_hash_lists, width), "array<bigint>"
    )
    set_id = F.xxhash64("group", "id", "payload").alias("owner")
    hashes = hash_udf(F.col("payload").cast("string"))
    sets = Checkpoint(
        members.join(texts, "id").select(
            "group", "id", "component", set_id, hashes.alias("hashes")
        )
    )
    exploded = sets.rows.withColumn("size", F.size("hashes").cast("bigint")).withColumn(
        "hash", F.explode("hashes")
    )
    shingles = exploded.select(
        "id", "component", "owner", "size", F.xxhash64("group", "hash").alias("shingle")
    )

    rarest_first = Window.partitionBy("id", "owner").orderBy("count", "shingle")
    with_counts = lookup_join(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    ranked = with_counts.withColumn("place", F.row_number().over(rarest_first))
    prefixes = Checkpoint(ranked.where(_is_in_prefix(threshold))).replacing(sets).rows

    # The smaller set of a similar pair needs a higher overlap ratio, so its prefix is shorter.
    in_short_prefix = F.bool_or(_is_in_prefix(2 * threshold / (1 + threshold)))
    is_shared = in_short_prefix & (F.min("component") != F.max("component"))
    shared = (
        prefixes.groupBy("shingle").agg(is_shared.alias("is_shared")).where("is_shared")
    )
    return members.join(
        lookup_join(prefixes, shared, ["shingle"], "semi").select("id").distinct(), "id"
    )


def _is_in_prefix(min_overlap: Fraction) -> Column:
    """Check whether the shingles from rank ``place`` onward make up at least ``min_overlap`` of their set."""
    return (F.col("size") - F.col("place") + 1) * min_overlap.denominator >= F.col(
        "size"
    ) * min_overlap.numerator


def _shingle_hash_lists(width: int, texts: pa.Array) -> pa.ListArray:
    sets = ShingleSets(texts, width)
    return lists(sets.hashes().view(np.int64), sets.owners, len(texts))
