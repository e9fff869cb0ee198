"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts and derives the continuation counts and discounts. A model is stored
as sorted hash arrays or, if it is too large to broadcast, as a table. Each text is assigned the language with the
lowest per-character cross-entropy, and is rejected if that value is unusually high compared with held-out texts in
the same language.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    CHUNK_BYTES,
    lists,
    pieces,
    make_struct_array,
    text_bytes,
    make_text_udf,
)
from kerbline.llm.characters import (
    NUM_CODE_POINTS,
    DIGIT,
    GOLDEN,
    LETTER,
    SPACE,
    CodePointBatch,
    search_sorted_keys,
)
from kerbline.llm.fitting import softmax
from kerbline.llm.frames import (
    ROW_COLUMN,
    CountedCheckpoint,
    can_broadcast,
    broadcast_or_salted_join,
    pack_columns,
    unpack_columns,
    with_struct_fields,
)
from kerbline.llm.stretches import TextSplitter, TextChunk
from kerbline.storage.scratch import materialize
from kerbline.storage.shipping import ship_library

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_ANY_CHARACTER = "(?s)."
_MIN_BACKOFF_WEIGHT = 1e-15

# Larger chunks are faster here because each distinct n-gram is looked up only once per chunk.
_CHUNK_BYTES = 4 * CHUNK_BYTES
_CHARACTER_BYTES = 4
_MAX_BUFFERED_NGRAMS = 500_000

_CALIBRATION_SHARE = 10
_EXCESS_STEP = 0.05

# Beyond this many characters, deviation from the language's mean cross-entropy reflects topic, not sampling noise.
_STEADY_LENGTH = 400


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. The row length seeds the hash to distinguish n-grams of different orders."""
    hashes = np.full(len(ngrams), ngrams.shape[1] + 1, np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN
        hashes += column
    return hashes


class _Grams:
    """The n-grams ending at each character of a text chunk, lowercased and with digits and whitespace normalised."""

    def __init__(self, chunk: TextChunk, order: int):
        self.rows = chunk.rows
        characters = CodePointBatch(chunk.texts, gap=order)
        code_points = characters.lowered
        np.putmask(code_points, characters.kinds == SPACE, ord(" "))
        np.putmask(code_points, characters.kinds == DIGIT, ord("0"))
        windows = sliding_window_view(code_points, order)
        encoded = pa.array(_hash_ngrams(windows)).dictionary_encode()
        self.numbers = encoded.indices.to_numpy().astype(np.int64)
        window_indices = np.empty(len(encoded.dictionary), np.int64)
        window_indices[self.numbers] = np.arange(len(windows))
        self.distinct = windows[window_indices]
        starts = characters.starts + chunk.start
        ends = np.minimum(characters.starts + chunk.end, characters.ends)
        self.lengths = ends - starts
        bounds = np.column_stack([starts, ends]).ravel()
        self.has_letter = np.logical_or.reduceat(characters.kinds >= LETTER, bounds)[
            ::2
        ]
        self._bounds = bounds - (order - 1)

    @classmethod
    def by_stretch(cls, texts: pa.Array, order: int) -> Iterator["_Grams"]:
        return (
            cls(chunk, order)
            for chunk in TextSplitter(_ANY_CHARACTER, context=order).stretches(texts)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct n-gram, over the n-gram occurrences in each non-empty text."""
        return np.add.reduceat(values.take(self.numbers), self._bounds)[::2]

    def counts(self) -> np.ndarray:
        """Count each distinct n-gram, excluding occurrences that end in chunk context or padding between texts."""
        widths = np.diff(self._bounds, prepend=0, append=len(self.numbers))
        gap_ngram_ids = self.numbers[np.repeat(np.arange(len(widths)) % 2 == 0, widths)]
        return np.bincount(self.numbers) - np.bincount(
            gap_ngram_ids, minlength=len(self.distinct)
        )

    def spelt(self) -> pa.Array:
        """Return the code points of each distinct n-gram as bytes."""
        count, order = self.distinct.shape
        buffers = [None, pa.py_buffer(self.distinct.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(order * _CHARACTER_BYTES), count, buffers
        ).cast(pa.binary())

    def by_text(self) -> pa.ListArray:
        """Return each text's distinct n-grams, each with its count and the text's ``has_letter`` flag."""
        text_ids = np.repeat(np.arange(len(self.rows)), self.lengths)
        positions = (
            np.arange(len(text_ids))
            + (self._bounds[1::2] - np.cumsum(self.lengths))[text_ids]
        )
        pairs, counts = np.unique(
            text_ids * len(self.distinct) + self.numbers[positions], return_counts=True
        )
        text_ids, ngram_ids = np.divmod(pairs, len(self.distinct))
        ngrams = make_struct_array(
            gram=self.spelt().take(ngram_ids),
            count=counts,
            has_letter=self.has_letter[text_ids],
        )
        return lists(ngrams, text_ids, len(self.rows))


@dataclass(frozen=True)
class _HashTable:
    """A lookup table keyed by sorted hashes. ``values`` has one extra, final entry: the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, weights: np.ndarray) -> "_HashTable":
        keys, key_indices = np.unique(hashes, return_inverse=True)
        return cls(keys, np.bincount(key_indices, weights, len(keys) + 1))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[search_sorted_keys(self.keys, hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """One language's discounted n-gram probabilities (``shares``) and their sum per context (``given_out``).

    The remaining probability mass backs off to the next shorter context, so the model stays normalised when pruned.
    """

    shares: _HashTable
    given_out: _HashTable

    def probabilities(
        self, suffix_hashes: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, given hashes from :func:`compute_suffix_hashes`."""
        probs = 1 / NUM_CODE_POINTS
        for ngrams, contexts in suffix_hashes:
            probs = (
                self.shares[ngrams]
                + (1 - self.given_out[contexts]).clip(_MIN_BACKOFF_WEIGHT) * probs
            )
        return probs


def compute_suffix_hashes(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-grams' (suffix hashes, context hashes) for each suffix length, shortest first."""
    return [
        (_hash_ngrams(ngrams[:, start:]), _hash_ngrams(ngrams[:, start:-1]))
        for start in reversed(range(ngrams.shape[1]))
    ]


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory language identifier.

    ``usual`` holds each language's mean cross-entropy on held-out texts. A text is rejected if its length-scaled
    excess over that baseline is above ``limit``.
    """

    order: int
    models: dict[str, CharacterModel]
    usual: dict[str, float] = field(default_factory=dict)
    limit: float = np.inf

    def identify(self, texts: pa.Array) -> pa.StructArray:
        return _build_predictions(
            list(self.models), self.usual, self.limit, *self._measure(texts)
        )

    def _measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's negative log-likelihood in bits per language, its length and whether it has a letter."""
        bits = np.zeros((len(texts), max(1, len(self.models))))
        lengths = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        for ngrams in _Grams.by_stretch(texts, self.order):
            suffix_hashes = compute_suffix_hashes(ngrams.distinct)
            for lang_index, model in enumerate(self.models.values()):
                bits[ngrams.rows, lang_index] += ngrams.sums(
                    -np.log2(model.probabilities(suffix_hashes))
                )
            lengths[ngrams.rows] += ngrams.lengths
            has_letter[ngrams.rows] |= ngrams.has_letter
        return bits, lengths, has_letter


@dataclass(frozen=True)
class DistributedLanguageModel:
    """A :class:`LanguageModel` too large to broadcast. N-gram probabilities are joined from the ``shares`` table."""

    order: int
    names: list[str]
    shares: DataFrame
    usual: dict[str, float] = field(default_factory=dict)
    limit: float = np.inf

    def identify_rows(self, docs: DataFrame, text_col: str) -> DataFrame:
        packed = materialize(pack_columns(docs, id=F.monotonically_increasing_id()))
        result_type = "array<struct<gram binary, count bigint, has_letter boolean>>"
        ngrams_udf = make_text_udf(
            docs.sparkSession, partial(_extract_ngrams_by_text, self.order), result_type
        )
        ngrams = packed.select(
            "id", ngrams_udf(F.col(ROW_COLUMN)[text_col]).alias("grams")
        ).select("id", F.inline("grams"))
        ngram_bits = CountedCheckpoint(
            self._bits(materialize(ngrams.select("gram").distinct()))
        )
        scored = broadcast_or_salted_join(
            ngrams, ngram_bits.rows, "gram", at_most=ngram_bits.count * len(self.names)
        )
        # Decimal sums are order-independent, so identical texts get identical scores.
        terms = (
            (F.col("count") * F.col("bits")[i]).cast("decimal(28,12)")
            for i in range(len(self.names))
        )
        doc_metrics = scored.groupBy("id").agg(
            F.array(*(F.sum(term).cast("double") for term in terms)).alias("bits"),
            F.sum("count").alias("length"),
            F.bool_or("has_letter").alias("has_letter"),
        )
        predictions = packed.join(doc_metrics, "id", "left").select(
            ROW_COLUMN, self._verdict().alias("result")
        )
        return unpack_columns(
            predictions,
            **{
                name: F.col("result")[name]
                for name in predictions.schema["result"].dataType.names
            },
        )

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``bits``, the negative log2 probability of each distinct n-gram's last character per language."""
        ngram = F.col("gram")
        size = F.length("gram") - _CHARACTER_BYTES
        join_keys = {
            "context": F.substring(ngram, 1, size),
            "shorter": F.substring(ngram, _CHARACTER_BYTES + 1, size),
        }
        context_mass = self.shares.groupBy(
            "lang", join_keys["context"].alias("context")
        ).agg(F.sum("share").alias("given"))
        backoff_weight = F.greatest(
            1 - F.nvl("given", F.lit(0.0)), F.lit(_MIN_BACKOFF_WEIGHT)
        )
        interpolated_prob = (
            F.nvl("share", F.lit(0.0)) + backoff_weight * F.col("chance")
        ).alias("chance")
        levels = [ngrams]
        while len(levels) <= self.order:
            levels.append(
                levels[-1].select(join_keys["shorter"].alias("gram")).distinct()
            )
        levels = [
            level.withColumn("lang", F.explode(F.lit(self.names))) for level in levels
        ]
        probs = levels.pop().withColumn("chance", F.lit(1 / NUM_CODE_POINTS))
        # Each level adds one character, so the alphabet size bounds the number of rows per join key.
        for level in reversed(levels):
            probs = (
                level.withColumns(join_keys)
                .join(probs.withColumnRenamed("gram", "shorter"), ["lang", "shorter"])
                .join(context_mass, ["lang", "context"], "left")
                .join(self.shares, ["lang", "gram"], "left")
                .select("lang", "gram", interpolated_prob)
            )
        bits_by_lang = F.sort_array(
            F.collect_list(F.struct("lang", (-F.log2("chance")).alias("bits")))
        )
        return probs.groupBy("gram").agg(bits_by_lang["bits"].alias("bits"))

    def _verdict(self) -> Column:
        predict = partial(_build_predictions, self.names, self.usual, self.limit)
        num_languages = len(self.names)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(
            bits: pa.Array, lengths: pa.Array, has_letter: pa.Array
        ) -> pa.Array:
            bits_by_lang = bits.flatten().to_numpy().reshape(-1, num_languages)
            return predict(
                bits_by_lang,
                lengths.to_numpy(),
                has_letter.to_numpy(zero_copy_only=False),
            )

        empty_text_defaults = {
            "bits": [0.0] * num_languages,
            "length": 0,
            "has_letter": False,
        }
        return predict_udf(
            *(F.nvl(name, F.lit(value)) for name, value in empty_text_defaults.items())
        )


def _extract_ngrams_by_text(order: int, texts: pa.Array) -> pa.ListArray:
    return TextSplitter(_ANY_CHARACTER, context=order).lists(
        lambda chunk: _Grams(chunk, order).by_text(), texts
    )


def _build_predictions(
    names: list[str],
    usual: dict[str, float],
    limit: float,
    bits: np.ndarray,
    lengths: np.ndarray,
    has_letter: np.ndarray,
) -> pa.StructArray:
    entropies = bits / lengths.clip(1)[:, None]
    is_scorable = has_letter & bool(names)
    best_index = np.where(is_scorable, entropies.argmin(axis=1), len(names))
    min_entropy = entropies.min(axis=1)
    length_scale = np.sqrt(lengths.clip(1, _STEADY_LENGTH))
    baselines = np.array([*(usual.get(name, np.inf) for name in names), np.inf])
    return make_struct_array(
        lang_pred=pa.array([*names, UNDETERMINED]).take(best_index),
        score=softmax(-np.log(2) * entropies * length_scale[:, None]).max(axis=1)
        * is_scorable,
        cross_entropy=pa.array(min_entropy, mask=~is_scorable),
        rejected=~is_scorable
        | ((min_entropy - baselines[best_index]) * length_scale > limit),
    )


def train_language_id(
    labelled: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    order: int = 3,
    max_ngrams: int | None = None,
    false_rejection_rate: float = 0.01,
) -> LanguageModel | DistributedLanguageModel:
    """Train a language identifier on all rows that have both a label and a text.

    All n-grams are counted and kept, unless ``max_ngrams`` prunes the model to those most frequent within their
    language. A model too large to broadcast stays in scratch storage. The rejection threshold is calibrated to
    ``false_rejection_rate`` on a 10% holdout, using models trained on the other 90%.
    """
    ship_library(labelled.sparkSession)
    examples = labelled.where(F.isnotnull(label_col)).select(
        F.col(label_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(text_col), F.lit(_CALIBRATION_SHARE)) == 0).alias(
            "is_aside"
        ),
    )
    partial_counts = examples.withColumn("text", text_bytes("text")).mapInArrow(
        partial(_count_partition_ngrams, order),
        "lang string, is_aside boolean, gram binary, count bigint",
    )
    count = F.col("count")
    totals = F.sum(count).alias("count"), F.sum(
        F.when(~F.col("is_aside"), count)
    ).alias("trial_count")
    counts = materialize(
        _with_continuation_counts(
            materialize(partial_counts.groupBy("lang", "gram").agg(*totals)), order
        )
    )
    calibration_model = _estimate_language_model(
        counts.select("lang", "gram", F.col("trial_count").alias("count")),
        order,
        max_ngrams,
    )
    baselines, threshold = _calibrate(
        identify_language(examples.where("is_aside"), calibration_model),
        false_rejection_rate,
    )
    return replace(
        _estimate_language_model(counts, order, max_ngrams),
        usual=baselines,
        limit=threshold,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel | DistributedLanguageModel,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1, relative to the other languages), ``cross_entropy`` and ``rejected``.

    Cross-entropy is in bits per character over the whole text. A rejected text is probably in none of the trained
    languages, but is still assigned the closest one. Null texts and texts without letters are rejected as ``und`` with
    score 0, as is every text if the model has no languages. Ties go to the first language by name. Only a distributed
    model requires shuffles, of the rows and of each text's distinct n-grams. Empty input returns no rows.
    """
    if isinstance(model, DistributedLanguageModel):
        return model.identify_rows(docs, text_col)
    return with_struct_fields(
        docs,
        make_text_udf(
            docs.sparkSession, model.identify, _PREDICTION_SCHEMA, _CHUNK_BYTES
        )(text_col),
    )


def _count_partition_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, with map-side aggregation in a bounded buffer."""
    keys, buffer = ["lang", "is_aside", "gram"], []

    def aggregate_buffer() -> pa.Table:
        sums = (
            pa.concat_tables(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])

    for counts in (
        counts for batch in batches for counts in _count_batch_ngrams(order, batch)
    ):
        buffer.append(counts)
        if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
            buffer = [aggregate_buffer()]
            if len(buffer[0]) > _MAX_BUFFERED_NGRAMS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from aggregate_buffer().to_batches()


def _count_batch_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[pa.Table]:
    indices_by_key = defaultdict(list)
    for row_index, key in enumerate(
        zip(batch["lang"].to_pylist(), batch["is_aside"].to_pylist(), strict=True)
    ):
        indices_by_key[key].append(row_index)
    for (lang, is_calibration), row_indices in indices_by_key.items():
        texts = batch["text"].take(row_indices)
        for ngrams in (
            x
            for chunk in pieces(texts, _CHUNK_BYTES)
            for x in _Grams.by_stretch(texts[chunk], order)
        ):
            counts = ngrams.counts()
            key_cols = {
                "lang": pa.repeat(lang, len(counts)),
                "is_aside": pa.repeat(is_calibration, len(counts)),
            }
            yield pa.table(
                {**key_cols, "gram": ngrams.spelt(), "count": counts}
            ).filter(counts > 0)


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts: the number of distinct preceding characters."""
    suffix = F.substring("gram", _CHARACTER_BYTES + 1, order * _CHARACTER_BYTES).alias(
        "gram"
    )
    continuation_counts = F.count("*").alias("count"), F.count_if(
        F.col("trial_count") > 0
    ).alias("trial_count")
    levels = [counts]
    while len(levels) < order:
        levels.append(levels[-1].groupBy("lang", suffix).agg(*continuation_counts))
    return reduce(DataFrame.unionByName, levels)


def _estimate_language_model(
    counts: DataFrame, order: int, max_ngrams: int | None
) -> LanguageModel | DistributedLanguageModel:
    count = F.col("count")
    ngrams = counts.where(count > 0).withColumn("size", F.length("gram"))
    singletons = F.count_if(count == 1) + 1
    doubletons = F.count_if(count == 2) + 1
    discount = (singletons / (singletons + 2 * doubletons)).alias("discount")
    level_stats = ngrams.groupBy("lang", "size").agg(
        discount, F.sum(count).alias("total")
    )
    context_window = Window.partitionBy(
        "lang", F.expr(f"substring(gram, 1, size - {_CHARACTER_BYTES})")
    )
    # ``level_stats`` has one row per language and order, and each window partition has at most one row per character.
    discounted_prob = (count - F.col("discount")) / F.sum(count).over(context_window)
    entries = ngrams.join(F.broadcast(level_stats), ["lang", "size"]).withColumn(
        "share", discounted_prob
    )
    if max_ngrams is not None:
        entries = entries.orderBy(F.desc(count / F.col("total")), "lang", "gram").limit(
            max_ngrams
        )
    checkpoint = CountedCheckpoint(entries.select("lang", "size", "gram", "share"))
    if checkpoint.count and not can_broadcast(counts.sparkSession, checkpoint.count):
        languages = sorted(
            row.lang for row in checkpoint.rows.select("lang").distinct().collect()
        )
        return DistributedLanguageModel(order, languages, checkpoint.rows.drop("size"))
    table = checkpoint.rows.toArrow()
    checkpoint.release()
    languages = sorted(table["lang"].unique().to_pylist())
    return LanguageModel(
        order,
        {
            lang: _build_character_model(table.filter(pc.field("lang") == lang))
            for lang in languages
        },
    )


def _build_character_model(entries: pa.Table) -> CharacterModel:
    parts = []
    for size in sorted(entries["size"].unique().to_pylist()):
        level = entries.filter(pc.field("size") == size)
        ngrams = np.frombuffer(b"".join(level["gram"].to_pylist()), np.uint32).reshape(
            len(level), -1
        )
        parts.append(
            (
                _hash_ngrams(ngrams),
                _hash_ngrams(ngrams[:, :-1]),
                level["share"].to_numpy(),
            )
        )
    ngrams, contexts, probs = map(np.concatenate, zip(*parts, strict=True))
    return CharacterModel(
        _HashTable.of_sums(ngrams, probs), _HashTable.of_sums(contexts, probs)
    )


def _calibrate(
    scored: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's baseline cross-entropy and the rejection threshold for ``false_rejection_rate``."""
    length_scale = F.sqrt(F.least(F.length("text"), F.lit(_STEADY_LENGTH))).alias(
        "steadiness"
    )
    correct = materialize(
        scored.where(F.col("lang") == F.col("lang_pred")).select(
            "lang", "cross_entropy", length_scale
        )
    )
    mean_entropy = F.avg(F.col("cross_entropy").cast("decimal(12,6)")).cast("double")
    baselines = correct.dropna().groupBy("lang").agg(mean_entropy.alias("usual"))
    excess_bin = F.ceil(
        (F.col("cross_entropy") - F.col("usual")) * F.col("steadiness") / _EXCESS_STEP
    )
    histogram = sorted(
        correct.dropna()
        .join(F.broadcast(baselines), "lang")
        .groupBy(excess_bin)
        .count()
        .collect()
    )
    if not histogram:
        return {}, np.inf
    bins, counts = np.array(histogram).T
    threshold = (
        bins[
            np.searchsorted(
                np.cumsum(counts), (1 - false_rejection_rate) * counts.sum()
            )
        ]
        * _EXCESS_STEP
    )
    return dict(baselines.collect()), float(threshold)
