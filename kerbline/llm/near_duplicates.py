"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per document. Documents that match on a whole band of registers share an LSH bucket.
2. Within each bucket, use the joint likelihood of two sketches to test whether the pair could reach the threshold.
   These candidate pairs connect documents into candidate groups. No text has been shuffled up to this point.
3. Within each candidate group, verify matches against the full shingle sets.

A bucket becomes oversized when many documents share a template without being duplicates. Those documents are passed
on as one candidate group, where an exact prefix filter rules them out in linear time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import make_struct_array, text_bytes, make_text_udf
from kerbline.llm.frames import (
    CountedCheckpoint,
    broadcast_or_salted_join,
    pack_columns,
    unpack_columns,
)
from kerbline.llm.linking import link_within_groups
from kerbline.llm.prefix_filter import possible_matches
from kerbline.llm.setsketch import REGISTER, SetSketch
from kerbline.llm.shingles import ShingleSets, jaccard_comparer
from kerbline.operators.skew import SALT, HotKeys
from kerbline.storage.scratch import Checkpoint

# Minimum weight of a document, in shingles, when sizing blocks for full-text comparison.
_TYPICAL_SHINGLES = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold ** band_size) ** bands`` (1 in
    80,000 by default) and fails the likelihood test with probability 1 in a million. Both false negative rates fall
    steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_size: int = 7
    sigmas: float = 4.75
    block_documents: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.block_documents)
            < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all counts be positive: {self}"
            )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_size)

    @property
    def _fewest_equal(self) -> float:
        """Minimum number of matching registers. Pairs with fewer are rejected without a likelihood test."""
        expected = self.threshold * self.sketch.registers
        return expected - (self.sigmas + 1) * math.sqrt(expected * (1 - self.threshold))

    def sketch_texts(self, texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets(texts, self.shingle_words)
        registers = self.sketch.of_sets(sets.hashes(), sets.owners, len(texts))
        return make_struct_array(
            n_shingles=sets.sizes,
            registers=pa.array(map(np.ndarray.tobytes, registers), pa.binary()),
        )

    def sketch_comparer(
        self, sketches: pa.StructArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = sketches.field("n_shingles").to_numpy()
        registers = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), REGISTER
        ).reshape(len(sizes), -1)

        def could_be_similar(item: int, others: np.ndarray) -> np.ndarray:
            is_candidate = (registers[others] == registers[item]).sum(
                axis=1, dtype=np.int32
            ) >= self._fewest_equal
            if len(candidates := others[is_candidate]):
                likelihood = self.sketch.compare(
                    registers[item],
                    sizes[item],
                    registers[candidates],
                    sizes[candidates],
                )
                is_candidate[is_candidate] = likelihood.could_reach(
                    self.threshold, self.sigmas
                )
            return is_candidate

        return could_be_similar


DEFAULT_SIMILARITY = Similarity()


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer key, ``n_shingles``, ``component_id`` (the smallest connected key) and ``kept`` flag.

    Text that is null or has no words never matches, and rows with a null key are always kept. Rows that share a key,
    including exact duplicates, count as one document with several texts and are kept or dropped together. Texts are
    never truncated. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    sketches = _compute_sketches(texts, similarity)
    sizes = sketches.rows.select("id", "payload.n_shingles")
    duplicates = _find_components(texts, sketches.rows, similarity)
    rows = broadcast_or_salted_join(
        sizes, duplicates.rows, "id", "left", at_most=duplicates.count
    )
    component_id = F.coalesce("component", "id").alias("component_id")
    return rows.select(
        F.col("id").alias(key),
        "n_shingles",
        component_id,
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_near_duplicates` marks as ``kept``, unchanged."""
    rows = pack_columns(docs, id=F.col(key).cast("bigint"), text=F.col(text))
    sketches = _compute_sketches(rows, similarity)
    duplicates = _find_components(rows, sketches.rows, similarity).replacing(sketches)
    return unpack_columns(
        broadcast_or_salted_join(
            rows, duplicates.rows, "id", "anti", at_most=duplicates.count
        )
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> Checkpoint:
    sketch_udf = make_text_udf(
        texts.sparkSession,
        similarity.sketch_texts,
        "n_shingles bigint, registers binary",
    )
    return Checkpoint(texts.select("id", sketch_udf("text").alias("payload")))


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity
) -> CountedCheckpoint:
    """Map each id connected to a smaller id by verified matches to the smallest id in its component."""
    valid_sketches = sketches.where(
        F.isnotnull("id") & (F.col("payload.n_shingles") > 0)
    )
    buckets = CountedCheckpoint(_candidate_buckets(valid_sketches, similarity))
    candidates = link_within_groups(
        buckets,
        valid_sketches,
        similarity.sketch_comparer,
        similarity.block_documents,
        _assign_main_component,
    )
    buckets.release()

    block_weight = similarity.block_documents * _TYPICAL_SHINGLES
    weight = F.least(
        F.greatest(F.max("payload.n_shingles"), F.lit(_TYPICAL_SHINGLES)),
        F.lit(block_weight),
    )
    exploded = candidates.select(
        F.explode(F.array("id", "component")).alias("id"),
        F.col("component").alias("group"),
    )
    member_sketches = broadcast_or_salted_join(
        valid_sketches, exploded.distinct(), "id", at_most=buckets.count
    )
    members = CountedCheckpoint(
        member_sketches.groupBy("id", "group").agg(weight.alias("weight"))
    )
    payloads = texts.select("id", text_bytes("text").alias("payload"))
    jaccard_args = similarity.shingle_words, Fraction(
        similarity.threshold
    ).limit_denominator(10**6)
    comparer = partial(jaccard_comparer, *jaccard_args)
    candidate_filter = partial(possible_matches, *jaccard_args)
    return CountedCheckpoint(
        link_within_groups(members, payloads, comparer, block_weight, candidate_filter)
    )


def _assign_main_component(crowd: DataFrame, _payloads: DataFrame) -> DataFrame:
    return crowd.withColumn("component", F.col("main"))


def _candidate_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of LSH buckets with more than one document. Hot buckets are salted to avoid skew.

    Duplicates collide in many bands, so all other buckets are keyed by a hash of their members and deduplicated.
    """
    band_bytes = similarity.band_size * REGISTER.itemsize

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )

    buckets = F.array(*map(hash_band, range(similarity.bands)))
    banded = sketches.select("id", "payload.registers").select(
        F.explode(buckets).alias("bucket"), "id"
    )
    hot_keys = HotKeys.find(banded, ["bucket"])
    window = Window.partitionBy("bucket", SALT)
    min_id, max_id, ids_hash = (
        agg.over(window)
        for agg in (F.min("id"), F.max("id"), F.bit_xor(F.xxhash64("id")))
    )
    group = F.when(hot_keys.salts(["bucket"]) > 1, F.col("bucket")).when(
        min_id != max_id, F.xxhash64(min_id, max_id, ids_hash)
    )
    # Without the explicit repartition, Spark would hash the ids first and include the hashes in the shuffle.
    partitioned = hot_keys.salt(banded, ["bucket"]).repartition("bucket", SALT)
    return (
        partitioned.select(group.alias("group"), "id")
        .where("group IS NOT NULL")
        .distinct()
        .withColumn("weight", F.lit(1))
    )
