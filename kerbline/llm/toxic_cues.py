"""Weak supervision: derive token labels from document labels for corpora without annotated toxic spans.

A cue is a word or word prefix that is far more frequent in toxic documents. Many such correlations are spurious,
especially for words from a heavily duplicated document. A cue must therefore also be among the best-supported cues in
several documents, where support counts only distinct documents and distinct preceding words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    CHUNK_BYTES,
    lists,
    iter_row_chunks,
    make_struct_array,
    text_bytes,
    make_text_udf,
)
from kerbline.llm.characters import CodePointBatch, search_sorted_keys
from kerbline.llm.frames import (
    CountedCheckpoint,
    can_broadcast,
    broadcast_or_salted_join,
)
from kerbline.llm.stretches import TextSplitter, TextChunk
from kerbline.storage.scratch import Checkpoint, materialize
from kerbline.storage.shipping import ship_library

SPANS_SCHEMA = "array<struct<start int, end int>>"

# Matches the last letter or digit of a word, followed by whitespace, a comma or a full stop.
WORD_END = r"[^\W_][\s,.、，。]"

_PREFIX_LENGTHS = range(3, 8)

# Pseudocount added to each cue's count in clean documents, which penalizes rare cues.
_COUNT_SMOOTHING = 2


class _Words:
    """The words of a batch of texts. ``cues`` has one column per distinct word: its prefix and whole-word hashes."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBatch(texts)
        self.starts, self.ends = self.characters.words()
        self.hashes = self.characters.hashes(self.starts, self.ends)
        encoded = pa.array(self.hashes).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[self.numbers] = np.arange(len(self.numbers))
        starts = self.starts[unique_indices]
        ends = self.ends[unique_indices]
        # Only proper prefixes get a hash; the rest are 0. Whole-word hashes are inverted to differ from prefix hashes.
        prefixes = [
            self.characters.hashes(starts, np.minimum(starts + length, ends))
            * (ends - starts > length)
            for length in _PREFIX_LENGTHS
        ]
        self.cues = np.stack([*prefixes, ~self.hashes[unique_indices]])

    def cue_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct cues in ascending order and their occurrence counts."""
        cues, inverse = np.unique(self.cues.ravel(), return_inverse=True)
        counts = np.bincount(
            inverse, np.tile(np.bincount(self.numbers), len(self.cues))
        ).astype(np.int64)
        return cues[cues > 0], counts[cues > 0]

    def matches(self, cues: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and cue of every match against the sorted ``cues``. Pass None to match all cues."""
        is_match = (
            self.cues > 0 if cues is None else search_sorted_keys(cues, self.cues) >= 0
        )
        word_indices, cue_types = np.nonzero(is_match.T[self.numbers])
        return word_indices, self.cues[cue_types, self.numbers[word_indices]].view(
            np.int64
        )


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_chunks(batches, 4 * CHUNK_BYTES):
        for chunk in TextSplitter(WORD_END).stretches(rows["text"]):
            cues, counts = _Words(chunk.texts).cue_counts()
            yield pa.record_batch({"cue": cues.view(np.int64), "count": counts})


def _select_discriminative_cues(
    toxic: DataFrame, clean: DataFrame, min_count: int, min_lift: float
) -> CountedCheckpoint:
    """Select cues that occur at least ``min_count`` times in toxic texts, with ``min_lift`` lift over clean texts."""
    classes = {"in_toxic": toxic, "in_clean": clean}
    toxic_counts, clean_counts = (
        texts.mapInArrow(_count_cues, "cue bigint, count bigint").withColumnRenamed(
            "count", name
        )
        for name, texts in classes.items()
    )
    sums = {name: F.coalesce(F.sum(name), F.lit(0)).cast("double") for name in classes}
    by_cue = toxic_counts.unionByName(clean_counts, allowMissingColumns=True).groupBy(
        "cue"
    )
    counts = by_cue.agg(*(total.alias(name) for name, total in sums.items()))
    candidates = Checkpoint(counts.where(F.col("in_toxic") >= min_count), **sums)
    toxic_total, clean_total = (candidates.metrics[name] for name in classes)
    has_min_lift = (
        F.col("in_toxic") * clean_total
        >= min_lift * (F.col("in_clean") + _COUNT_SMOOTHING) * toxic_total
    )
    selected = CountedCheckpoint(candidates.rows.where(has_min_lift).select("cue"))
    candidates.release()
    return selected


def _collect_for_broadcast(cues: CountedCheckpoint) -> np.ndarray | None:
    """Collect the cues in ascending order, or return None if there are too many to broadcast and a join is needed."""
    if not can_broadcast(cues.rows.sparkSession, cues.count):
        return None
    return np.sort(cues.rows.toArrow()["cue"].to_numpy().view(np.uint64))


def _cue_occurrences(cues: np.ndarray | None, stretch: TextChunk) -> pa.ListArray:
    words = _Words(stretch.texts)
    matched, cue = words.matches(cues)
    row_ids = words.characters.owners(words.starts)
    has_previous = (matched > 0) & (row_ids[matched - 1] == row_ids[matched])
    previous_word = (words.hashes[matched - 1] * has_previous).view(np.int64)
    in_chunk = stretch.owns(
        words.starts[matched] - words.characters.starts[row_ids[matched]]
    )
    return lists(
        make_struct_array(cue=cue[in_chunk], after=previous_word[in_chunk]),
        row_ids[matched[in_chunk]],
        len(stretch.rows),
    )


def _select_top_cues(
    toxic: DataFrame, cues: CountedCheckpoint, min_documents: int
) -> CountedCheckpoint:
    """Select cues whose support is at least half the document's maximum in ``min_documents`` or more documents."""
    broadcast_cues = _collect_for_broadcast(cues)
    find_occurrences = partial(
        TextSplitter(WORD_END, context=1).lists,
        partial(_cue_occurrences, broadcast_cues),
    )
    occurrences_udf = make_text_udf(
        toxic.sparkSession, find_occurrences, "array<struct<cue bigint, after bigint>>"
    )
    matches = toxic.select(
        F.xxhash64("text").alias("document"), occurrences_udf("text").alias("sightings")
    )
    matches = matches.select("document", F.inline("sightings"))
    if broadcast_cues is None:
        matches = broadcast_or_salted_join(
            matches, cues.rows, "cue", "semi", at_most=cues.count
        )
    occurrences = materialize(matches)
    support = F.least(F.count_distinct("document"), F.count_distinct("after")).alias(
        "support"
    )
    cue_support = occurrences.groupBy("cue").agg(support)
    doc_cues = broadcast_or_salted_join(
        occurrences.select("document", "cue").distinct(),
        cue_support,
        "cue",
        at_most=cues.count,
    )
    with_max_support = doc_cues.withColumn(
        "best", F.max("support").over(Window.partitionBy("document"))
    )
    top_cues = with_max_support.where(
        (2 * F.col("support") >= F.col("best")) & (F.col("support") > min_documents)
    )
    return CountedCheckpoint(
        top_cues.groupBy("cue")
        .count()
        .where(F.col("count") >= min_documents)
        .select("cue")
    )


def _word_offsets(
    words: _Words, indices: np.ndarray, stretch: TextChunk, **extra_fields: np.ndarray
) -> pa.ListArray:
    """Return the start and end offsets of the words at ``indices``, grouped by text."""
    row_ids = words.characters.owners(words.starts[indices])
    start, end = (
        np.stack([words.starts[indices], words.ends[indices]])
        - words.characters.starts[row_ids]
    ).astype(np.int32)
    return lists(
        make_struct_array(
            start=stretch.offset + start, end=stretch.offset + end, **extra_fields
        ),
        row_ids,
        len(stretch.rows),
    )


def _matching_spans(cues: np.ndarray, stretch: TextChunk) -> pa.ListArray:
    words = _Words(stretch.texts)
    return _word_offsets(words, np.unique(words.matches(cues)[0]), stretch)


def _all_cue_spans(stretch: TextChunk) -> pa.ListArray:
    words = _Words(stretch.texts)
    matched, cue = words.matches(None)
    return _word_offsets(words, matched, stretch, cue=cue)


def _annotate_spans(lines: DataFrame, cues: CountedCheckpoint) -> DataFrame:
    """Return the lines that contain a cue, with the ``spans`` of the matching words."""
    spark = lines.sparkSession
    broadcast_cues = _collect_for_broadcast(cues)
    if broadcast_cues is not None:
        spans_udf = make_text_udf(
            spark,
            partial(
                TextSplitter(WORD_END).lists, partial(_matching_spans, broadcast_cues)
            ),
            SPANS_SCHEMA,
        )
        return lines.withColumn("spans", spans_udf("text")).where(F.size("spans") > 0)
    numbered = materialize(lines.withColumn("line", F.monotonically_increasing_id()))
    extract_cues = partial(TextSplitter(WORD_END).lists, _all_cue_spans)
    cues_udf = make_text_udf(
        spark, extract_cues, "array<struct<start int, end int, cue bigint>>"
    )
    words = numbered.select("line", cues_udf("text").alias("words")).select(
        "line", F.inline("words")
    )
    matches = broadcast_or_salted_join(
        words, cues.rows, "cue", "semi", at_most=cues.count
    )
    spans = matches.groupBy("line").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return numbered.join(spans, "line").select("text", "spans")


def label_tokens(
    labelled: DataFrame,
    label: str = "toxic",
    text: str = "text",
    min_documents: int = 3,
    min_lift: float = 12.0,
) -> DataFrame:
    """Split materialized documents labelled 1 (toxic) or 0 into ``text`` lines with the ``spans`` of their toxic words.

    Cues are counted over all documents and must be ``min_lift`` times rarer in clean ones. The selected cues are
    broadcast if there are few enough and joined otherwise, with the same result. Lines of toxic documents that contain
    no cue are dropped because their labels are unknown. Rows with any other label, a null label or a null text are
    ignored.
    """
    ship_library(labelled.sparkSession)
    toxic, clean = (
        labelled.where(F.col(label) == value).select(text_bytes(text).alias("text"))
        for value in (1, 0)
    )
    cues = _select_top_cues(
        toxic,
        _select_discriminative_cues(toxic, clean, min_documents + 1, min_lift),
        min_documents,
    )
    lines = F.explode(F.split(F.col("text").cast("string"), "\n")).alias("text")
    annotated = _annotate_spans(toxic.select(lines), cues)
    return annotated.unionByName(
        clean.select(lines).withColumn("spans", F.array().cast(SPANS_SCHEMA))
    )
