"""Repartitioning for cases where Spark's purely size-based partitioning would leave cores idle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.plans.sizes import MEGABYTE, input_bytes
from kerbline.session import total_cores, shuffle_partitions

_TASK_BYTES = 32 * MEGABYTE
_TRIVIAL_BYTES = MEGABYTE // 2

# A few dozen output partitions hash unevenly into one bucket per core. Smaller buckets can be coalesced evenly.
_BUCKETS_PER_CORE = 8


def repartition_small_input(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as parsing.

    A small input may be a single Parquet row group, which one task would read. Large inputs are returned unchanged.
    ``id_cols`` are the row-identifying columns to hash on.
    """
    num_cores = total_cores(rows.sparkSession)
    return (
        rows.repartition(num_cores, *id_cols)
        if _TRIVIAL_BYTES < input_bytes(rows) < num_cores * _TASK_BYTES
        else rows
    )


def rebalance_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition before a partitioned write to avoid many small files.

    Unlike ``repartition``, rebalancing splits a partition that is too large for one task. However, it would send a
    small batch, whose run time is dominated by file creation, to a single task.
    """
    if not partition_cols:
        return rows
    spark = rows.sparkSession
    if input_bytes(rows) < _TASK_BYTES:
        return rows.repartition(total_cores(spark), *partition_cols)
    return rows.hint(
        "rebalance",
        max(shuffle_partitions(spark), _BUCKETS_PER_CORE * total_cores(spark)),
        *partition_cols
    )
