"""Text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary word n-gram and word-shape n-gram features. Each feature is scaled by its log-count
ratio between good and poor texts, which Spark computes over the full training set. A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., 2008), and its margin is calibrated on held-out texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import lists, make_text_udf
from kerbline.llm.characters import (
    SPACE,
    SYMBOL,
    CodePointBatch,
    bucket,
    chain,
    deduplicate_per_group,
    find_true_runs,
    mix64,
)
from kerbline.llm.fitting import fit_logistic, sigmoid
from kerbline.llm.frames import bounded_sample, with_struct_fields
from kerbline.llm.stretches import TextSplitter, TextChunk
from kerbline.storage.scratch import Checkpoint

# Words and shapes are hashed into separate ranges so that rare word bigrams do not collide with the few shape features.
_WORD_BITS, _SHAPE_BITS = 18, 16
NUM_FEATURES = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)

# A feature depends on its last word and at most three preceding words.
_WORD_SPLITTER = TextSplitter(r"\S[\t-\r ]", context=3)

_CALIBRATION_ONE_IN = 8
_PRIOR_SLOPE = 3.0
_MAX_EPOCHS = 40
_DUAL_TOLERANCE = 0.1


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and feature indices, deduplicated per text."""
    parts = list(map(_extract_chunk_features, _WORD_SPLITTER.stretches(texts)))
    return parts[0] if len(parts) == 1 else _merge_features(parts)


def _merge_features(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_per_group(*map(np.concatenate, zip(*parts, strict=True)))


def _extract_chunk_features(stretch: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Extract a chunk's features, excluding those whose last word is in the overlapping context.

    A word's shape encodes its first and last characters (the symbol itself, otherwise the character class), whether
    it repeats the previous word, and whether it ends a line.
    """
    characters = CodePointBatch(stretch.texts)
    starts, ends = find_true_runs(characters.kinds != SPACE)
    text_indices = characters.owners(starts)
    words = characters.hashes(starts, ends)
    row_ids = stretch.rows[text_indices]
    in_chunk = stretch.owns(starts - characters.starts[text_indices])

    def encode_shape(positions: np.ndarray) -> np.ndarray:
        classes = characters.kinds[positions]
        return np.where(
            classes == SYMBOL, characters.codes[positions] + 8, classes
        ).astype(np.uint64)

    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = (words[1:] == words[:-1]) & (row_ids[1:] == row_ids[:-1])
    shapes = mix64(
        encode_shape(starts) << 26
        | encode_shape(ends - 1) << 2
        | repeats << 1
        | (characters.codes[ends] == 10)
    )

    parts = []
    for tokens, max_n, bits, offset in (
        (words, 2, _WORD_BITS, 0),
        (shapes, 3, _SHAPE_BITS, 1 << _WORD_BITS),
    ):
        ngrams = tokens
        parts.append((row_ids[in_chunk], offset + bucket(ngrams[in_chunk], bits)))
        for lag in range(1, max_n):
            ngrams = chain(ngrams[:-1], tokens[lag:])
            is_valid = in_chunk[lag:] & (row_ids[lag:] == row_ids[:-lag])
            parts.append(
                (row_ids[lag:][is_valid], offset + bucket(ngrams[is_valid], bits))
            )
    return _merge_features(parts)


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    row_ids, features = _extract_features(texts)
    return lists(features.astype(np.int32), row_ids, len(texts))


@dataclass(frozen=True)
class QualityModel:
    """A trained NBSVM model.

    ``weights`` apply to the binary features after scaling by ``ratios`` and L2 normalization. ``line`` holds the
    calibration slope and intercept.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    line: tuple[float, float] = (_PRIOR_SLOPE, 0.0)

    def margins(
        self, row_ids: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values * values, num_rows))
        return (
            np.bincount(row_ids, values * self.weights[features], num_rows)
            / norms.clip(1e-12)
            + self.bias
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        slope, intercept = self.line
        return pa.array(
            sigmoid(
                slope * self.margins(*_extract_features(texts), len(texts)) + intercept
            )
        )


def train_quality(
    labelled: DataFrame,
    label: str = "quality",
    text: str = "text",
    cost: float = 4.0,
    max_rows: int = 10_000,
    max_features: int = 10_000_000,
) -> QualityModel:
    """Train on texts labelled 1 (good) or 0 (poor). Rows with any other label or a null label are ignored.

    One text in eight is held out for calibration, and the log-count ratios are computed over all the rest. The SVM and
    the calibration are each fitted on a sample of at most ``max_rows`` texts and ``max_features`` active features in
    total. If there are no labelled rows, the model scores every text 0.5.
    """
    features_udf = make_text_udf(labelled.sparkSession, _feature_lists, "array<int>")
    examples = Checkpoint(
        labelled.where(F.col(label).isin(0, 1)).select(
            features_udf(text).alias("features"),
            (F.col(label) == 1).alias("is_good"),
            (F.pmod(F.xxhash64(text), F.lit(_CALIBRATION_ONE_IN)) == 0).alias(
                "is_aside"
            ),
        )
    )

    def collect_sample(df: DataFrame) -> tuple[pa.ListArray, np.ndarray]:
        sampled = bounded_sample(df, F.size("features"), max_rows, max_features)
        table = (
            sampled.withColumn("draw", F.xxhash64("features", "is_good"))
            .toArrow()
            .sort_by("draw")
        )
        return table["features"].combine_chunks(), table["is_good"].to_numpy()

    ratios = _log_count_ratios(examples.rows.where("NOT is_aside"))
    model = _fit_hinge(
        ratios, *collect_sample(examples.rows.where("NOT is_aside")), cost
    )
    holdout, is_good = collect_sample(examples.rows.where("is_aside"))
    examples.release()
    margins = model.margins(
        holdout.value_parent_indices().to_numpy(),
        holdout.flatten().to_numpy(),
        len(holdout),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    return replace(
        model, line=tuple(fit_logistic(inputs, is_good, model.line, penalty=1.0))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column: the probability, from 0 to 1, that the text as a whole is good.

    A null or empty text has no features and is scored from the model's bias alone. Identical texts get identical
    scores. No shuffle is needed, and empty input returns no rows.
    """
    return with_struct_fields(
        docs,
        F.struct(
            make_text_udf(docs.sparkSession, model.scores, "double")(text).alias(
                "score"
            )
        ),
    )


def _count_partition_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in batches:
        is_good = batch["is_good"].to_numpy(zero_copy_only=False)
        for class_counts, class_mask in zip(counts, (~is_good, is_good), strict=True):
            np.add.at(
                class_counts,
                batch["features"].filter(class_mask).flatten().to_numpy(),
                1,
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "poor": counts[0, seen], "good": counts[1, seen]}
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's log-count ratio. Smoothing is proportional to class size, so unseen features get 0."""
    partial_counts = examples.mapInArrow(
        _count_partition_features, "feature bigint, poor bigint, good bigint"
    )
    table = (
        partial_counts.groupBy("feature")
        .agg(F.sum("poor").alias("poor"), F.sum("good").alias("good"))
        .toArrow()
    )
    poor, good = counts = np.zeros((2, NUM_FEATURES))
    counts[:, table["feature"].to_numpy()] = (
        table["poor"].to_numpy(),
        table["good"].to_numpy(),
    )
    totals = counts.sum(axis=1).clip(1)
    return np.log(
        (good / totals[1] + 1 / totals.min()) / (poor / totals[0] + 1 / totals.min())
    )


def _fit_hinge(
    ratios: np.ndarray, examples: pa.ListArray, is_good: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent. Each step solves for one example's multiplier in ``[0, cost]``."""
    features = np.split(
        examples.flatten().to_numpy(), np.cumsum(examples.value_lengths().to_numpy())
    )
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    multipliers = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            values = ratios.take(features[row])
            sign = 1.0 if is_good[row] else -1.0
            norm = float(values @ values) ** 0.5
            scale, curvature = (1 / norm, 2.0) if norm else (0.0, 1.0)
            gradient = (
                sign * (scale * float(weights.take(features[row]) @ values) + bias) - 1
            )
            step = (
                min(max(multipliers[row] - gradient / curvature, 0.0), cost)
                - multipliers[row]
            )
            if step:
                multipliers[row] += step
                weights[features[row]] += step * sign * scale * values
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _DUAL_TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)
