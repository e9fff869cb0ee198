"""Toxic span detection with a conditional random field (CRF), and document-level toxicity scoring."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    lists,
    iter_row_chunks,
    make_struct_array,
    text_bytes,
    make_text_udf,
)
from kerbline.llm.characters import CodePointBatch, bucket
from kerbline.llm.crf import CrfWeights, Posterior, fit_crf
from kerbline.llm.fitting import fit_logistic, sigmoid
from kerbline.llm.frames import bounded_sample, with_struct_fields
from kerbline.llm.stretches import TextSplitter, TextChunk
from kerbline.llm.toxic_cues import WORD_END, label_tokens
from kerbline.storage.scratch import Checkpoint

_FEATURE_BITS = 22
_PREFIX_LENGTHS = range(3, 8)
_SUFFIX_LENGTH = 4

# Index of the feature used to find harmless look-alikes of toxic words: the four-character prefix.
_LOOKALIKE_FEATURE = 2

# Token probabilities below this are not accumulated; otherwise length alone would make a clean document score as toxic.
_SUSPECT_THRESHOLD = 0.05
_MAX_PROBABILITY = 1 - 1e-5
_CALIBRATION_ONE_IN = 5

# A token's influence decays along the CRF chain and drops below rounding error well within this many tokens.
_WORD_SPLITTER = TextSplitter(WORD_END, context=256)

_EMPTY_WEIGHTS = CrfWeights(
    np.zeros(0, np.int64), np.zeros(0, np.float32), bias=-np.inf, bond=0.0
)


class _Tokens:
    """Word tokens for a batch of texts, with hashed features: the word, its prefixes, its suffix and both neighbours."""

    def __init__(self, texts: pa.Array):
        characters = CodePointBatch(texts)
        self.text_starts, (self.starts, self.ends) = (
            characters.starts,
            characters.words(),
        )
        self.text_ends, self.owners = characters.ends, characters.owners(self.starts)
        self.continues = np.diff(self.owners, prepend=-1) == 0
        word_hashes = characters.hashes(self.starts, self.ends)
        hashes = [
            word_hashes,
            *(
                characters.hashes(
                    self.starts, np.minimum(self.starts + size, self.ends)
                )
                for size in _PREFIX_LENGTHS
            ),
            characters.hashes(
                np.maximum(self.ends - _SUFFIX_LENGTH, self.starts), self.ends
            ),
            np.roll(word_hashes, 1) * self.continues,
            np.roll(word_hashes * self.continues, -1),
        ]
        self.features = np.stack(
            [
                bucket(values, _FEATURE_BITS) ^ index
                for index, values in enumerate(hashes)
            ]
        )

    def overlap(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap a span in their text."""
        text_indices = spans.value_parent_indices().to_numpy()
        flat_spans = spans.flatten()
        starts, ends = (
            np.minimum(
                self.text_starts[text_indices]
                + flat_spans.field(name).to_numpy().clip(0),
                self.text_ends[text_indices],
            )
            for name in ("start", "end")
        )
        open_counts = np.bincount(
            np.searchsorted(self.ends, starts, side="right"),
            minlength=len(self.ends) + 1,
        )
        close_counts = np.bincount(
            np.searchsorted(self.starts, ends), minlength=len(self.ends) + 1
        )
        return np.cumsum(open_counts - close_counts)[:-1] > 0


@dataclass(frozen=True)
class _TokenPredictions:
    """Per-token predictions for ``count`` texts: text index (``owners``), offsets and toxic probability (``chances``)."""

    count: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chances: np.ndarray

    def spans(self) -> pa.ListArray:
        """Return each text's toxic spans: the offsets of consecutive tokens with a probability of at least 0.5."""
        is_toxic = self.chances >= 0.5
        extends_span = (
            is_toxic & np.roll(is_toxic, 1) & (np.diff(self.owners, prepend=-1) == 0)
        )
        first_idx = np.flatnonzero(is_toxic & ~extends_span)
        last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
        return lists(
            make_struct_array(start=self.starts[first_idx], end=self.ends[last_idx]),
            self.owners[first_idx],
            self.count,
        )

    def evidence(self) -> np.ndarray:
        """Return per-text features: log odds of any toxic word, log toxic word count, a length term and an intercept."""
        is_suspect = self.chances >= _SUSPECT_THRESHOLD
        text_indices = self.owners[is_suspect]
        suspect_probs = self.chances[is_suspect]
        ones = np.ones(self.count)
        max_prob = np.zeros(self.count)
        all_clean_prob = ones.copy()
        np.maximum.at(max_prob, self.owners, self.chances)
        np.multiply.at(all_clean_prob, text_indices, 1 - suspect_probs)
        toxic_prob = np.maximum(max_prob, 1 - all_clean_prob).clip(
            1 - _MAX_PROBABILITY, _MAX_PROBABILITY
        )
        toxic_counts = np.bincount(text_indices, suspect_probs, self.count)
        word_counts = np.bincount(self.owners, None, self.count)
        features = (
            np.log(toxic_prob / (1 - toxic_prob)),
            np.log1p(toxic_counts),
            toxic_prob * np.log1p(word_counts),
            ones,
        )
        # Round off floating-point noise that depends on the text's position in the batch.
        return np.column_stack(features).round(6)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger plus calibration weights that map a document's :meth:`evidence` features to toxicity log odds."""

    chain: CrfWeights
    weighing: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        predictions = self._tagging(texts)
        can_be_toxic = (
            np.bincount(predictions.owners, minlength=len(texts)) > 0
        ) & np.isfinite(self.chain.bias)
        score = (
            sigmoid((predictions.evidence() * self.weighing).sum(axis=1)) * can_be_toxic
        )
        return make_struct_array(score=score, spans=predictions.spans())

    def evidence(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._tagging(texts).evidence().tolist())

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        dense_weights[self.chain.features] = self.chain.weights
        return dense_weights

    def _tagging(self, texts: pa.Array) -> _TokenPredictions:
        chunk_results = map(self._marginals, _WORD_SPLITTER.stretches(texts))
        return _TokenPredictions(
            len(texts), *map(np.concatenate, zip(*chunk_results, strict=True))
        )

    def _marginals(self, chunk: TextChunk) -> list[np.ndarray]:
        tokens = _Tokens(chunk.texts)
        emissions = (
            self._table.take(tokens.features).sum(axis=0, dtype=np.float64)
            + self.chain.bias
        )
        probs = Posterior(emissions, tokens.continues, self.chain.bond).marginals()
        bounds = (
            np.stack([tokens.starts, tokens.ends]) - tokens.text_starts[tokens.owners]
        )
        in_chunk = chunk.owns(bounds[0])
        offsets = (chunk.offset + bounds).astype(np.int32)
        return [
            values[in_chunk] for values in (chunk.rows[tokens.owners], *offsets, probs)
        ]


def train_tagger(
    annotated_df: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    max_rows: int = 20_000,
    max_bytes: int = 1_000_000,
    penalty: float = 0.05,
    steps: int = 80,
) -> ToxicityModel:
    """Train a tagger on passages with toxic spans given as ``(start, end)`` character offsets (0-based, end-exclusive).

    The model is fitted on three samples, each capped at ``max_rows`` passages and ``max_bytes`` of text: passages with
    spans, clean passages, and hard negatives (clean passages with a word that shares a prefix with a toxic word). Null
    texts, null lists and empty spans count as no spans. If there are no spans at all, the model flags nothing as toxic.
    """
    valid_spans = F.filter(
        F.coalesce(spans_col, F.array()), lambda span: span["start"] < span["end"]
    )
    passages = Checkpoint(
        annotated_df.select(F.col(text_col).alias("text"), valid_spans.alias("spans"))
    )

    def sample_examples(
        df: DataFrame,
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        sample_df = bounded_sample(
            df.withColumn("text", text_bytes("text")),
            F.length("text"),
            max_rows,
            max_bytes,
        )
        batches = sample_df.toArrow().sort_by("text").to_batches()
        tokenized = (
            (_Tokens(chunk["text"]), chunk["spans"])
            for chunk in iter_row_chunks(batches)
        )
        return [
            (tokens.features.astype(np.int32), tokens.continues, tokens.overlap(spans))
            for tokens, spans in tokenized
        ]

    crf_weights, examples = _EMPTY_WEIGHTS, sample_examples(
        passages.rows.where("size(spans) > 0")
    )
    toxic_prefixes = [
        features[_LOOKALIKE_FEATURE, is_toxic] for features, _, is_toxic in examples
    ]
    if any(map(len, toxic_prefixes)):
        clean_df = passages.rows.where("size(spans) = 0")
        has_prefix_udf = make_text_udf(
            annotated_df.sparkSession,
            partial(_has_prefix, np.hstack(toxic_prefixes)),
            "boolean",
        )
        hard_negatives = Checkpoint(clean_df.where(has_prefix_udf("text")))
        examples += sample_examples(clean_df) + sample_examples(hard_negatives.rows)
        hard_negatives.release()
        crf_weights = fit_crf(
            *map(np.hstack, zip(*examples, strict=True)), penalty, steps
        )
    passages.release()
    return ToxicityModel(crf_weights)


def _has_prefix(beginnings: np.ndarray, texts: pa.Array) -> pa.Array:
    has_match = np.zeros(len(texts), bool)
    for chunk in TextSplitter(WORD_END).stretches(texts):
        tokens = _Tokens(chunk.texts)
        text_indices = tokens.owners[
            np.isin(tokens.features[_LOOKALIKE_FEATURE], beginnings, kind="table")
        ]
        has_match[chunk.rows[text_indices]] = True
    return pa.array(has_match)


def train_toxicity(
    labelled_df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    max_documents: int = 100_000,
) -> ToxicityModel:
    """Train on documents labelled 1 (toxic) or 0, deriving spans with :func:`~kerbline.llm.toxic_cues.label_tokens`.

    One document in five is held out from tagger training. The calibration from token marginals to a document score
    is fitted on that holdout set, sampled down to at most ``max_documents``.
    """
    valid_df = labelled_df.where(F.col(label_col).isin(0, 1))
    documents = Checkpoint(
        valid_df.select(F.col(text_col).alias("text"), F.col(label_col).alias("toxic"))
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_ONE_IN)) == 0
    model = train_tagger(label_tokens(documents.rows.where(~is_holdout)))
    features_udf = make_text_udf(
        labelled_df.sparkSession, model.evidence, "array<double>"
    )
    features = features_udf("text").alias("facts")
    holdout = Checkpoint(
        documents.rows.where(is_holdout).select(
            F.xxhash64("text").alias("draw"), "toxic", features
        )
    )
    sample = (
        bounded_sample(holdout.rows, F.lit(1), max_documents, max_documents)
        .toArrow()
        .sort_by("draw")
    )
    holdout.replacing(documents).release()
    inputs = (
        sample["facts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.weighing))
    )
    return replace(
        model,
        weighing=tuple(
            fit_logistic(
                inputs, sample["toxic"].to_numpy(), model.weighing, penalty=0.3
            )
        ),
    )


def _tagger_udf(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    return make_text_udf(
        docs.sparkSession,
        model.tag,
        "score double, spans array<struct<start int, end int>>",
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` and the toxic ``spans``: runs of words with a toxic probability of at least 0.5.

    The score, from 0 to 1, is the probability that the text is toxic, given its token marginals. A text that is null
    or has no words scores 0 and has no spans. Identical texts get identical scores. No shuffle is needed, and empty
    input produces empty output.
    """
    return with_struct_fields(docs, _tagger_udf(docs, model)(text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(_tagger_udf(docs, model)(text_col)["score"] < threshold)
