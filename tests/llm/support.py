"""Test helpers for building small corpora and computing expected results. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.literals import literal_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "id row result Score shard slot size copies target group tie digest content spans findings a.b".split()

# Nonsense words that stand in for toxic terms in the tests.
TOXIC_WORDS = ("grox", "zwerp")

_SYLLABLES = "ba be di do fa gu ka ki lo lu ma mi ne no pa ri sa so tu ve".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(seed: int, word_count: int = 60) -> str:
    return " ".join(words(random.Random(seed), word_count)).capitalize() + "."


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(rng, 40)
    tokens.insert(
        rng.randrange(40), TOXIC_WORDS[seed % 2] + rng.choice(["", "ish", "er"])
    )
    return " ".join(tokens)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return literal_rows(spark, rows, schema).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in docs.columns
    )
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def to_utf8_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(1, len(tokens) - shingle_size + 1))
        }
        if tokens
        else set()
    )


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def brute_force_near_duplicates(
    rows: Sequence[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingles_by_id = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    edges = (
        (left_id, right_id)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            shingles_by_id.items(), 2
        )
        if left_shingles
        and 9 * len(left_shingles & right_shingles)
        >= 4 * (len(left_shingles) + len(right_shingles))
    )
    return [
        (doc_id, len(shingles_by_id[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingles_by_id, edges).items()
    ]
