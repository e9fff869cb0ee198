"""Exact deduplication by three-stage aggregation, so that no single task has to process a whole duplicate group.

1. Each task combines the duplicates in its own partition. This is the map-side half of the first aggregation.
2. The partial results are merged by digest and salt. Hot digests have many salts, all others one.
3. The per-salt results for each digest are merged.

Rows are only ever merged with their full content in the key: a digest partitions rows but never determines equality.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.frames import (
    ROW_COLUMN,
    ascii_lower,
    content_hash,
    pack_columns,
    unpack_columns,
)
from kerbline.operators.skew import HotKeys, lookup_join, salted_join
from kerbline.storage.scratch import Checkpoint, materialize

TextFunction = Callable[[Column], Column]

# Only the N most frequent digests are salted. Any other accounts for less than 1/N of the rows.
_MAX_SALTED_DIGESTS = 1024
_ROWS_PER_SALT = 256
_MAX_SALTS = 1024


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return each row's key, ``keep_id`` (the largest key with equal text), ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are identical after ``normalise``; null counts as empty. A null key sorts lowest.
    Rows with the same key and text all count towards the group and get the same result. Empty input returns
    no rows, and other columns are ignored.
    """
    rows = _hash_contents(docs, key, text, normalise, digest).select(
        "id", "content", "digest", F.col("id").alias("keep_id")
    )
    max_id = F.max("keep_id").alias("keep_id")
    digests = materialize(rows.select("id", "digest"))
    hot_digests = _find_hot_digests(digests)
    groups = Checkpoint(
        _aggregate_by_content(rows, hot_digests, max_id)
        .drop("content")
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1),
        collisions=F.count_if("collides"),
    )
    members = salted_join(
        digests,
        groups.rows.where("NOT collides").drop("collides"),
        ["digest"],
        hot=hot_digests,
    )
    if groups.metrics["collisions"]:
        # Different contents share these digests, so resolve the hash collisions by also joining on content.
        colliding_rows = lookup_join(
            rows, groups.rows.where("collides").select("digest"), ["digest"], "semi"
        )
        by_content = _aggregate_by_content(
            colliding_rows, hot_digests, max_id, keep_content=True
        )
        resolved = salted_join(
            colliding_rows.drop("keep_id"), by_content, ["digest", "content"]
        )
        members = members.unionByName(resolved.drop("content"))
    is_kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return members.select(
        F.col("id").alias(key), "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged, with only one row per key and text."""
    rows = _hash_contents(docs, key, text, normalise, digest).withColumn(
        "rank", F.struct("id", "tie")
    )
    aggregates = F.max("rank").alias("rank"), F.max_by(ROW_COLUMN, "rank").alias(
        ROW_COLUMN
    )
    return unpack_columns(
        _aggregate_by_content(rows, _find_hot_digests(rows), *aggregates)
    )


def _hash_contents(
    docs: DataFrame, key: str, text: str, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    rows = pack_columns(
        docs,
        id=F.col(key),
        content=normalise(F.coalesce(text, F.lit(""))),
        tie=content_hash(docs),
    )
    return rows.withColumn("digest", digest(F.col("content")))


def _find_hot_digests(rows: DataFrame) -> HotKeys:
    counts = (
        rows.groupBy(F.xxhash64("digest").alias("hash"))
        .count()
        .where(F.col("count") > 1)
    )
    # ``coalesce`` merges each task's top digests on an executor, so the driver collects only the final list.
    top_digests = (
        counts.orderBy(F.desc("count"), "hash").limit(_MAX_SALTED_DIGESTS).coalesce(1)
    )
    hashes_by_salt_count = defaultdict(list)
    for digest_hash, count in top_digests.collect():
        hashes_by_salt_count[
            min(_MAX_SALTS, 2 << (count // _ROWS_PER_SALT).bit_length())
        ].append(digest_hash)
    return HotKeys(hashes_by_salt_count)


def _aggregate_by_content(
    rows: DataFrame,
    hot_digests: HotKeys,
    *aggregates: Column,
    keep_content: bool = False
) -> DataFrame:
    """Return one row per content, with its ``digest``, ``group_size`` and the ``aggregates`` that pick the row to keep.

    A group with a single salt is fully aggregated before the last stage, so a unique id is shuffled instead of its
    content. Rows are partitioned by digest alone, so it is safe for a retried task to assign different ids.
    """
    salt_count = hot_digests.salts(["digest"])
    salted = rows.withColumn("salt", F.pmod(F.spark_partition_id(), salt_count))
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.count("*").alias("group_size"), *aggregates
    )
    needs_content = F.lit(keep_content) | (salt_count > 1)
    partials = per_salt.withColumns(
        {
            "content": F.when(needs_content, F.col("content")),
            "settled": F.when(~needs_content, F.monotonically_increasing_id()),
        }
    )
    grouped = partials.repartition("digest").groupBy("digest", "settled", "content")
    return grouped.agg(F.sum("group_size").alias("group_size"), *aggregates).drop(
        "settled"
    )
