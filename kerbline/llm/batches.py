"""Run vectorised functions on Spark's Arrow batches in small chunks to bound memory use per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline.storage.shipping import ship_library

CHUNK_BYTES = 1 << 18

# Per-row overhead added to the text length, which limits the row count of chunks with very short texts.
_ROW_BYTES = 256


def text_bytes(text_col: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes that vectorised functions expect, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide a batch into chunks of about ``size`` bytes without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(
        np.diff(cumulative_bytes // size, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Iterate over a partition's rows in chunks, applying :func:`pieces` to the ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in pieces(batch["text"], size))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function that takes an array of texts, such as a model method, in an Arrow UDF.

    The function is broadcast with all the state it references, so that state must be bounded in size.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in pieces(texts, size):
                yield broadcast_func.value(texts[chunk])
            # Python workers are reused across tasks and would otherwise retain this memory in later stages.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its output.
    nondeterministic_udf = process_batches.asNondeterministic()
    return lambda text_col: nondeterministic_udf(text_bytes(text_col))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by an integer key. Much cheaper than ``applyInArrow`` for many small groups."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def compute_group_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return each group's start offset in the sorted ``group_ids``, followed by the last group's end offset."""
    return np.searchsorted(group_ids, np.arange(num_groups + 1))


def lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build one list per group from values sorted by group id."""
    return pa.ListArray.from_arrays(
        compute_group_offsets(group_ids, num_groups).astype(np.int32), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
