"""Skew-tolerant joins for data in which a few keys dominate the larger side.

Hot keys are detected from a small sample. Sampling affects only partitioning, never the result.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.plans.sizes import MEGABYTE, fits_broadcast, input_bytes
from kerbline.session import shuffle_partitions

# Inputs below this size skip hot key detection because no key is large enough to cause a straggler.
MIN_BYTES_SETTING = "spark.kerbline.skew.minBytes"
DEFAULT_MIN_BYTES = 8 * MEGABYTE

# The input is modelled as equal-sized splits, a few per shuffle partition. A key is hot if it fills at least two.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 1 << 16
SAMPLES_PER_SPLIT = 32

SALT = "_salt"


def fits_one_task(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an input is small enough for one task, even if every row has the same key."""
    return size_bytes < int(spark.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES)))


def planning_sample(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SPLIT`` rows per split. Return None if the input is too small for skew to matter."""
    spark = df.sparkSession
    if fits_one_task(spark, input_bytes(df)):
        return None
    sample_size = (
        min(MAX_SPLITS, SPLITS_PER_PARTITION * shuffle_partitions(spark))
        * SAMPLES_PER_SPLIT
    )
    return df.sample(fraction=sample_size / max(sample_size, df.count()), seed=0)


def hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Build a predicate that checks whether the ``xxhash64`` of the key columns is in ``hashes``."""
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({quoted_keys}) IN ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def row_hash(df: DataFrame) -> Column:
    """Build a hash for distributing rows that is stable when a task is retried after executor loss.

    The input partition ID is included so that duplicate rows are still spread out. Floating-point columns are excluded
    because a recomputed sum may round differently. Maps and variants are excluded because they cannot be hashed.
    """
    hash_cols = (
        name
        for name, dtype in df.dtypes
        if not re.search("double|float|map<|variant", dtype)
    )
    return F.xxhash64(*hash_cols, F.spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of keys that are too large for a single task, grouped by their number of salt buckets.

    The total number of salt buckets across hot keys is at most about twice ``MAX_SPLITS``, regardless of input size.
    """

    hashes: Mapping[int, Collection[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        sample_df = planning_sample(df.select(F.xxhash64(*keys).alias("key")))
        if sample_df is None:
            return cls()
        hashes = defaultdict(list)
        for key_hash, count in (
            sample_df.groupBy("key")
            .count()
            .where(F.col("count") >= 2 * SAMPLES_PER_SPLIT)
            .collect()
        ):
            hashes[1 << (count // SAMPLES_PER_SPLIT).bit_length()].append(key_hash)
        return cls(hashes)

    def salt(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each hot-key row to one of its key's salt buckets. All other rows get salt 0."""
        return facts.withColumn(
            SALT, F.pmod(row_hash(facts), self.salts(keys)).cast("int")
        )

    def replicate(self, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return dimension.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.salts(keys) - 1))
        )

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key."""
        return F.coalesce(
            *(
                F.when(hash_in(keys, hashes), count)
                for count, hashes in self.hashes.items()
            ),
            F.lit(1),
        )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Shuffle-join facts to a dimension, salting hot keys to spread their rows across tasks.

    Only hot-key dimension rows are replicated, so the dimension barely grows. ``how`` is inner, left, semi or anti.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied dimension rows")
    if hot is None:
        hot = HotKeys.find(facts, keys)
    if not hot:
        return facts.join(dimension, list(keys), how)
    # Align the join key types because equal values of different types hash differently.
    aligned_df = dimension.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    return (
        hot.salt(facts, keys)
        .join(hot.replicate(aligned_df, keys), [*keys, SALT], how)
        .drop(SALT)
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with a broadcast join if the dimension is small enough, otherwise a salted join.

    If the facts are expensive to compute, pass their ``hot`` keys, or a similar, cheaper DataFrame to sample as ``like``.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(
        facts, dimension, keys, how, hot if like is None else HotKeys.find(like, keys)
    )


def hot_key_split_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_values: Sequence[object],
    label_col: str = "key_group",
) -> DataFrame:
    """Inner-join hot keys and remaining keys separately, labelling the rows ``hot`` or ``tail``.

    The dimension must have one row per key, so its hot subset has at most one row per hot value. That subset is
    broadcast to avoid shuffling the hot facts. The remaining keys use a regular join.
    """
    is_hot = F.col(key).isin(list(hot_values))
    hot_df = facts.where(is_hot).join(F.broadcast(dimension.where(is_hot)), key)
    tail_df = facts.where(~is_hot).join(dimension.where(~is_hot), key)
    return hot_df.withColumn(label_col, F.lit("hot")).unionByName(
        tail_df.withColumn(label_col, F.lit("tail"))
    )
