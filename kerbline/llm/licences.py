"""Detect licence declarations with a paragraph classifier and confirm its predictions against templates.

The classifier is a multinomial logistic regression over binary unigram and bigram features from the templates.
Positive examples for each licence family are templates with random word dropout, embedded in corpus paragraphs. The
``unknown`` class is trained on those paragraphs alone and on hard negatives. Because the classifier predicts only one
family, each flagged paragraph is also compared with the templates of all other families.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    lists,
    compute_group_offsets,
    find_run_starts,
    make_struct_array,
    text_bytes,
    make_text_udf,
)
from kerbline.llm.characters import (
    CodePointBatch,
    chain,
    deduplicate_per_group,
    search_sorted_keys,
)
from kerbline.llm.fitting import minimise, softmax
from kerbline.llm.frames import bounded_sample, with_struct_fields
from kerbline.llm.licence_notices import HARD_NEGATIVES, NOTICES, NOTICE_PREFIXES
from kerbline.llm.stretches import TextSplitter, TextChunk

UNKNOWN = "unknown"

_EXAMPLES_PER_TEMPLATE = 24
_CALIBRATION_SHARE = 5
_L2_PENALTY = 0.05

# An out-of-vocabulary word. Every training example starts with it, so each has at least one word.
_FILLER = "x"

_LINE_FEED, _RETURN = map(ord, "\n\r")
_PARAGRAPH_TERMINATORS = [*map(ord, "\n.!?")]
_PARAGRAPH_SPLITTER = TextSplitter(r"[\n.!?]\r?\n")


class _Paragraphs:
    """Paragraphs with at least one word, split at empty lines and at lines that end a sentence."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBatch(texts)
        codes, (starts, ends) = self.characters.codes, self.characters.words()
        newlines = np.flatnonzero(codes == _LINE_FEED)
        breaks = newlines[
            np.isin(
                codes[newlines - 1 - (codes[newlines - 1] == _RETURN)],
                _PARAGRAPH_TERMINATORS,
            )
        ]
        bounds = np.unique(np.searchsorted(starts, breaks))
        self.starts = starts[bounds[:-1]]
        self.ends = ends[bounds[1:] - 1]
        self.count = len(bounds) - 1
        self.words = self.characters.hashes(starts, ends)
        self.of_word = np.repeat(np.arange(self.count), np.diff(bounds))

    @classmethod
    def of_lines(cls, lines: Sequence[str]) -> "_Paragraphs":
        return cls(pa.array([line.encode() for line in lines], pa.binary()))

    def pairs(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of each bigram whose words are both selected by ``word_mask``."""
        starts = np.flatnonzero(
            word_mask[:-1] & word_mask[1:] & (self.of_word[:-1] == self.of_word[1:])
        )
        return self.of_word[starts], chain(self.words[starts], self.words[starts + 1])


@dataclass(frozen=True)
class _Indicators:
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], weights.shape[1]), weights.dtype)
        starts = find_run_starts(self.rows)
        product[self.rows[starts]] = np.add.reduceat(
            weights.take(self.columns, axis=0), starts
        )
        return product

    def transposed(self) -> "_Indicators":
        order = np.argsort(self.columns, kind="stable")
        return _Indicators(self.columns[order], self.rows[order], self.shape[::-1])

    def where(self, row_mask: np.ndarray) -> "_Indicators":
        entry_mask = row_mask[self.rows]
        new_index = np.cumsum(row_mask) - 1
        return _Indicators(
            new_index[self.rows[entry_mask]],
            self.columns[entry_mask],
            (row_mask.sum(), self.shape[1]),
        )


class Templates:
    """Licence notice templates whose unigrams and bigrams form the feature vocabulary. Class 0 is ``unknown``."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.classes = [UNKNOWN, *notices]
        labelled = [
            (label, " ".join(variant.split()))
            for label, sentences in enumerate(notices.values(), start=1)
            for sentence in sentences
            for variant in self._wordings(sentence)
        ]
        self.families = np.array([label for label, _ in labelled])
        self.sentences = [text for _, text in labelled]
        parsed = _Paragraphs.of_lines(self.sentences)
        if parsed.count != len(self.sentences):
            raise ValueError("every template needs words")
        self._words = np.unique(parsed.words)
        self._pairs = np.unique(parsed.pairs(np.ones(len(parsed.words), bool))[1])
        matrix = self.features(parsed)
        self._shares = np.zeros(matrix.shape[::-1], np.float32)
        self._shares[matrix.columns, matrix.rows] = (
            1 / np.diff(compute_group_offsets(matrix.rows, parsed.count))[matrix.rows]
        )
        self._holds = self._shares.T > 0
        family_counts = np.logical_or.reduceat(
            self._holds, find_run_starts(self.families)
        ).sum(axis=0)
        is_bigram = np.arange(matrix.shape[1]) >= len(self._words)
        unigrams, bigrams = (
            self._rarest(self._holds & mask, family_counts)
            for mask in (~is_bigram, is_bigram)
        )
        self._key_words = unigrams
        self._key_pairs = np.where(
            bigrams.any(axis=1, keepdims=True), bigrams, unigrams
        )

    @staticmethod
    def _rarest(has_feature: np.ndarray, family_counts: np.ndarray) -> np.ndarray:
        """Return a mask of each template's most distinctive features: those that occur in the fewest families."""
        return has_feature & (
            family_counts
            == np.where(has_feature, family_counts, np.inf).min(axis=1, keepdims=True)
        )

    @staticmethod
    def _wordings(sentence: str) -> list[str]:
        matched = [prefix for prefix in NOTICE_PREFIXES if sentence.startswith(prefix)]
        return (
            [prefix + sentence.removeprefix(matched[0]) for prefix in NOTICE_PREFIXES]
            if matched
            else [sentence]
        )

    def features(self, paragraphs: _Paragraphs) -> _Indicators:
        unigram_ids = search_sorted_keys(self._words, paragraphs.words)
        bigram_rows, hashes = paragraphs.pairs(unigram_ids >= 0)
        bigram_ids = search_sorted_keys(self._pairs, hashes)
        rows = np.append(
            paragraphs.of_word[unigram_ids >= 0], bigram_rows[bigram_ids >= 0]
        )
        columns = np.append(
            unigram_ids[unigram_ids >= 0],
            len(self._words) + bigram_ids[bigram_ids >= 0],
        )
        return _Indicators(
            *deduplicate_per_group(rows, columns),
            (paragraphs.count, len(self._words) + len(self._pairs)),
        )

    def containment(self, features: _Indicators) -> np.ndarray:
        """Return the fraction of each template's unigrams and bigrams present in each paragraph."""
        return features.times(self._shares).astype(np.float64).round(4)

    def declared(
        self,
        words: np.ndarray,
        containment: np.ndarray,
        min_containment: float,
        predicted: int,
    ) -> list[int]:
        """Return the families declared by a paragraph's ``words``, ordered by last mention.

        Templates of different families share most of their wording, so any family other than ``predicted`` must also
        match a distinctive unigram and bigram of its template. A family whose matched features are fully covered by
        better matches is dropped.
        """
        bigram_ids = search_sorted_keys(self._pairs, chain(words[:-1], words[1:]))
        last_positions = np.full(len(self._shares), -1)
        for offset, ids in (
            (0, search_sorted_keys(self._words, words)),
            (len(self._words), bigram_ids),
        ):
            np.maximum.at(
                last_positions, offset + ids[ids >= 0], np.flatnonzero(ids >= 0)
            )
        candidates = np.flatnonzero(containment >= min_containment)
        matches, key_unigrams, key_bigrams = (
            mask[candidates] & (last_positions >= 0)
            for mask in (self._holds, self._key_words, self._key_pairs)
        )
        is_eligible = (key_unigrams.any(axis=1) & key_bigrams.any(axis=1)) | (
            self.families[candidates] == predicted
        )
        best_first = np.lexsort((-matches.sum(axis=1), -containment[candidates]))
        covered = np.zeros(len(last_positions), bool)
        last_mentions = {}
        for i in best_first[is_eligible[best_first]]:
            family = self.families[candidates[i]]
            if family in last_mentions or (matches[i] & ~covered).any():
                last_mentions[family] = last_positions[key_bigrams[i]].max(
                    initial=last_mentions.get(family, -1)
                )
                covered |= matches[i]
        return sorted(last_mentions, key=last_mentions.get)


@dataclass(frozen=True)
class LicenceModel:
    templates: Templates
    weights: np.ndarray
    intercepts: np.ndarray
    min_containment: float

    def scan(self, texts: pa.Array) -> pa.ListArray:
        return _PARAGRAPH_SPLITTER.lists(self._findings, texts)

    def _findings(self, chunk: TextChunk) -> pa.ListArray:
        paragraphs = _Paragraphs(chunk.texts)
        features = self.templates.features(paragraphs)
        logits = features.times(self.weights) + self.intercepts
        is_flagged = logits.argmax(axis=1) > 0
        probs = softmax(logits[is_flagged].astype(np.float64))
        template_containment = self.templates.containment(features.where(is_flagged))
        flagged = np.flatnonzero(is_flagged)
        rows, family = self._families(
            paragraphs, flagged, probs.argmax(axis=1), template_containment
        )
        containment = (
            template_containment[rows] * (family[:, None] == self.templates.families)
        ).max(axis=1)
        text_indices = paragraphs.characters.owners(paragraphs.starts[flagged[rows]])
        bounds = (
            np.stack([paragraphs.starts, paragraphs.ends])[:, flagged[rows]]
            - paragraphs.characters.starts[text_indices]
        )
        findings = make_struct_array(
            family=pa.array(self.templates.classes).take(family),
            start=(chunk.offset + bounds[0]).astype(np.int32),
            end=(chunk.offset + bounds[1]).astype(np.int32),
            probability=probs[rows, family],
            containment=containment,
            confirmed=containment >= self.min_containment,
        )
        return lists(findings, text_indices, len(chunk.rows))

    def _families(
        self,
        paragraphs: _Paragraphs,
        flagged: np.ndarray,
        predicted: np.ndarray,
        containment: np.ndarray,
    ) -> np.ndarray:
        """Return each finding's paragraph, as an index into ``flagged``, and its family."""
        families = predicted[:, None].tolist()
        offsets = compute_group_offsets(paragraphs.of_word, paragraphs.count)
        matches_other_family = (containment >= self.min_containment) & (
            predicted[:, None] != self.templates.families
        )
        for row in np.flatnonzero(matches_other_family.any(axis=1)):
            words = paragraphs.words[offsets[flagged[row]] : offsets[flagged[row] + 1]]
            declared = self.templates.declared(
                words, containment[row], self.min_containment, predicted[row]
            )
            families[row] = declared or families[row]
        findings = [
            (row, family)
            for row, row_families in enumerate(families)
            for family in row_families
        ]
        return np.array(findings, np.int64).reshape(-1, 2).T


def train_licence_scanner(
    docs: DataFrame,
    text: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.75,
    max_rows: int = 400,
    max_bytes: int = 1_000_000,
) -> LicenceModel:
    """Train a classifier for the licence families in ``notices``, using a sample of ``docs`` as background text.

    The sample is capped at ``max_rows`` documents and ``max_bytes`` of text. ``docs`` needs no labels and may be empty.
    A prediction is confirmed if the paragraph contains at least ``min_containment`` of the unigrams and bigrams of one
    of that family's templates.
    """
    templates = Templates(notices)
    sample = bounded_sample(
        docs.select(text_bytes(text).alias("text")),
        F.length("text"),
        max_rows,
        max_bytes,
    )
    lines = {
        line
        for row in sample.collect()
        for line in bytes(row.text).decode(errors="replace").splitlines()
    }
    lines = [f"{_FILLER} {line}" for line in sorted(lines)]
    max_containment = templates.containment(
        templates.features(_Paragraphs.of_lines(lines))
    ).max(axis=1)
    background = [
        line
        for line, containment in zip(lines, max_containment, strict=True)
        if containment < 0.5
    ]

    labels, examples = zip(*_generate_examples(templates, background), strict=True)
    features = templates.features(_Paragraphs.of_lines(examples))
    labels = np.array(labels)
    is_holdout = np.arange(len(labels)) % _CALIBRATION_SHARE == 0
    targets = np.eye(len(templates.classes))[labels]
    weights, intercepts = _fit_softmax(
        features.where(~is_holdout), targets[~is_holdout]
    )
    scale, unknown_bias = _calibrate(
        features.where(is_holdout).times(weights) + intercepts, targets[is_holdout]
    )
    intercepts = scale * intercepts + unknown_bias * (np.arange(len(intercepts)) == 0)
    return LicenceModel(
        templates, (scale * weights).astype(np.float32), intercepts, min_containment
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, text: str = "text"
) -> DataFrame:
    """Scan every paragraph of the text and add the ``findings``, ``licences`` and ``licence`` columns.

    A paragraph flagged by the classifier yields one finding per ``family`` confirmed by a template, in declaration
    order, or otherwise a single finding for the predicted family. A finding holds the paragraph's ``start`` and ``end``
    character offsets, the classifier's ``probability`` (split across the paragraph's families), the ``containment`` of
    the family's best-matching template and a ``confirmed`` flag. ``licences`` lists the confirmed families sorted by
    name, and ``licence`` is the last one declared, or ``unknown``. Null or empty text has no findings. Rows are scanned
    independently, with no shuffle, and empty input returns no rows.
    """
    fields = "family string, start int, end int, probability double, containment double, confirmed boolean"
    scan_udf = make_text_udf(docs.sparkSession, model.scan, f"array<struct<{fields}>>")
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return with_struct_fields(
        docs, F.struct(scan_udf(text).alias("findings"))
    ).withColumns(
        {
            "licences": F.sort_array(F.array_distinct(confirmed)),
            "licence": F.coalesce(
                F.try_element_at(confirmed, F.lit(-1)), F.lit(UNKNOWN)
            ),
        }
    )


def _generate_examples(
    templates: Templates, background: Sequence[str]
) -> Iterator[tuple[int, str]]:
    """Yield ``(label, paragraph)`` training examples."""
    rng = random.Random(0)
    yield from ((0, line) for line in background)

    def add_context(words: Sequence[str]) -> str:
        before, after = (
            rng.choice(rng.choice([[""], HARD_NEGATIVES, background or [""]]))
            for _ in range(2)
        )
        return " ".join([_FILLER, before, *words, after])

    labelled = list(
        zip(templates.families, map(str.split, templates.sentences), strict=True)
    )
    for family, words in labelled:
        common = {
            word
            for other_family, other_words in labelled
            if other_family != family
            for word in other_words
        }
        for _ in range(_EXAMPLES_PER_TEMPLATE):
            yield family, add_context(
                [word for word in words if word not in common or rng.random() > 0.15]
            )
        for _ in range(_EXAMPLES_PER_TEMPLATE // 6):
            yield 0, add_context(
                [word if word in common else _FILLER for word in words][
                    : len(words) // 2 + 1
                ]
            )
            yield 0, add_context([rng.choice(words)])


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    probs = softmax(logits)
    return -np.log((probs * targets).sum(axis=1).clip(1e-300)).sum(), probs - targets


def _fit_softmax(
    features: _Indicators, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features_t = features.transposed()
    shape = (features.shape[1] + 1, targets.shape[1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape)
        loss, errors = _cross_entropy(
            features.times(weights[:-1]) + weights[-1], targets
        )
        gradient = np.vstack([features_t.times(errors), errors.sum(axis=0)])
        return (
            loss + _L2_PENALTY * params @ params / 2,
            gradient.ravel() + _L2_PENALTY * params,
        )

    fitted = minimise(
        objective, np.zeros(shape).ravel(), steps=80, tolerance=1e-4
    ).reshape(shape)
    return fitted[:-1], fitted[-1]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a scale for all logits and a bias for the ``unknown`` class on held-out examples."""
    prior = np.array([1.0, 0.0])
    is_unknown = np.arange(targets.shape[1]) == 0

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            params[0] * logits + params[1] * is_unknown, targets
        )
        delta = params - prior
        return (
            loss + delta @ delta / 2,
            np.array([(errors * logits).sum(), errors[:, 0].sum()]) + delta,
        )

    return minimise(objective, prior, steps=50)
