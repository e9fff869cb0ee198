"""DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.skew import salted_join
from kerbline.plans.sizes import broadcast_limit
from kerbline.storage.scratch import Checkpoint

ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# At this limit, a table with a few numeric columns takes tens of megabytes on an executor.
MAX_BROADCAST_ROWS = 1_000_000

_SAMPLE_STEPS_PER_OCTAVE = 16


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave other characters unchanged. Pure ASCII text uses the faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def pack_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack the input columns into the ``ROW_COLUMN`` struct to avoid name collisions with the added ``columns``."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(rows: DataFrame, /, **outputs: Column) -> DataFrame:
    """Restore the packed columns and append ``outputs``, which replace columns of the same name."""
    names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in outputs
    ]
    return rows.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in names),
        *(column.alias(name) for name, column in outputs.items()),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    rows = pack_columns(df, result=struct)
    return unpack_columns(
        rows,
        **{
            name: F.col("result")[name] for name in rows.schema["result"].dataType.names
        },
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, giving a tie-breaker that is stable across runs and partitionings."""
    names = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(*(f"`{name}`" for name in names))


class CountedCheckpoint(Checkpoint):
    """A checkpoint that records its row count in ``count``."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        super().__init__(rows, count=F.count("*"), **metrics)
        self.count = self.metrics["count"]


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    """Return whether a table with this many rows and a few numeric columns can be broadcast."""
    return rows <= MAX_BROADCAST_ROWS and broadcast_limit(spark) >= 0


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, at_most: int
) -> DataFrame:
    """Join a narrow numeric table of up to ``at_most`` rows, by broadcast if possible, otherwise by a salted join."""
    if can_broadcast(df.sparkSession, at_most):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], how)


def bounded_sample(
    rows: DataFrame, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Return a reproducible random sample of at most ``max_rows`` whole rows with total size at most ``max_size``.

    Rows are hashed into about a thousand buckets of geometrically increasing size, and those that fit are selected.
    """
    hash_value = F.shiftrightunsigned(content_hash(rows), 1) + 1.0
    bucket = F.floor(F.log2(hash_value) * _SAMPLE_STEPS_PER_OCTAVE)
    selected_buckets = []
    for bucket_id, count, total in sorted(
        rows.groupBy(bucket).agg(F.count("*"), F.sum(F.nvl(size, F.lit(0)))).collect()
    ):
        if count <= max_rows and total <= max_size:
            selected_buckets.append(bucket_id)
            max_rows = max_rows - count
            max_size = max_size - total
    return rows.where(bucket.isin(selected_buckets))
