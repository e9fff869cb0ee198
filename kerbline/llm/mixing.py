"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is first filled with complete epochs. For the remainder, every document is assigned an exponential
random key divided by its quality, and documents are selected in key order until their total size reaches the target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import content_hash, pack_columns, unpack_columns
from kerbline.llm.running_totals import BucketedRows
from kerbline.operators.numbering import with_row_number
from kerbline.storage.scratch import materialize

# Takes one row per ``source`` with its ``source_size``, and adds the column ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

# Keys are bucketed on a log scale, which splits a source evenly regardless of the scale of its quality scores.
_FINE_BUCKETS_PER_OCTAVE = 16384
_COARSE_BITS = 9

_QUALITY_RANGE = (1e-30, 1e30)
_RANDOM_BITS = 52


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "number",
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit([*map(float, weights)]), index).alias("weight")
        )

    return assign_weights


def prose_quality(text: Column | str) -> Column:
    """Return a cheap quality score from 0 to 1 for unscored corpora. It is 0.5 when 2% of bytes are markup symbols."""
    symbol_count = F.regexp_count(text, F.lit(r"[!#$%&*<=>^_|~]"))
    return 1 / (
        1
        + 50 * F.coalesce(F.try_divide(symbol_count, F.octet_length(text)), F.lit(0.0))
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus size that uses each source at most ``max_epochs`` times."""

    weighting: Weighting
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def targets(self, sizes: DataFrame) -> DataFrame:
        """Add ``target``, each source's weighted allocation, redistributing any excess over a source's limit."""
        sources = materialize(self.weighting(sizes))
        weight = F.col("weight")
        limit = F.col("source_size") * self.max_epochs
        scale, prev_num_capped = 0.0, None
        while True:
            is_capped = (weight > 0) & (weight * scale >= limit)
            sums = (
                F.sum("source_size"),
                F.sum(F.when(is_capped, limit)),
                F.sum(F.when(~is_capped, weight)),
            )
            num_capped, total, capped_size, uncapped_weight = sources.agg(
                F.count_if(is_capped), *sums
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return sources.withColumn(
                    "target", F.least(weight * scale, limit.cast("double"))
                )
            scale = max(
                scale, (self.share * total - (capped_size or 0)) / uncapped_weight
            )
            prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    quality: Column | None = None,
    source: str = "source",
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, the sampled ``copies`` and their size, ``taken``.

    Each source ends up within half a document of its target. Null is treated as a separate source. A null size counts
    as 0, and the document is still sampled normally. A null quality counts as 1; documents with zero, negative or NaN
    quality are sampled last. Sampling keys come from a hash of the seed and the whole row, so reruns are deterministic;
    duplicate rows count as separate documents but sort together. Empty input returns no rows.
    """
    sampled = _sample_copies(docs, config, size, quality, source)
    amount = F.col("amount")
    copies = F.col("copies")
    source_cols = {name: F.col(name) for name in ("source_size", "target")}
    return unpack_columns(
        sampled, size=amount, **source_cols, copies=copies, taken=copies * amount
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    quality: Column | None = None,
    source: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row, unchanged, repeated as many times as :func:`plan_mix` samples it."""
    sampled = _sample_copies(docs, config, size, quality, source)
    return unpack_columns(
        sampled.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _sample_copies(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    quality: Column | None,
    source: str,
) -> DataFrame:
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    score = (
        F.lit(1.0)
        if quality is None
        else F.nanvl(F.coalesce(quality.cast("double"), F.lit(1.0)), min_quality)
    )
    rows = pack_columns(
        docs,
        group=F.struct(F.col(source).alias("source")),
        amount=F.greatest(size.cast("bigint"), F.lit(0)),
        quality=F.least(F.greatest(score, min_quality), max_quality),
        tie=F.xxhash64(F.lit(config.seed), content_hash(docs)),
    )
    uniform = (F.shiftrightunsigned("tie", 64 - _RANDOM_BITS) + 0.5) / float(
        1 << _RANDOM_BITS
    )
    # Buckets are never null. The coalesce marks them non-nullable, which stops Spark from re-evaluating every text
    # for a null check on the join keys.
    rows = (
        rows.withColumn("draw", -F.log(uniform) / F.col("quality"))
        .withColumn(
            "fine",
            F.coalesce(F.floor(F.log2("draw") * _FINE_BUCKETS_PER_OCTAVE), F.lit(0)),
        )
        .withColumn("coarse", F.shiftright("fine", _COARSE_BITS))
    )
    bucketed = BucketedRows(rows, "group", ["coarse", "fine"])
    sizes = bucketed.totals.groupBy(F.col("group.source").alias("source")).agg(
        F.sum("amount").alias("source_size")
    )
    targets = config.targets(sizes).select(
        F.struct("source").alias("group"), "source_size", "target"
    )
    with_totals = bucketed.with_total_before(["draw", "tie"], per_key=targets)

    source_size = F.col("source_size")
    target = F.col("target")
    epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    is_sampled = F.col("before") + F.col("amount") / 2 < target - epochs * source_size
    return with_totals.withColumn(
        "copies", (epochs + is_sampled.cast("int")).cast("int")
    )
