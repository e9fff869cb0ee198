"""Gapless row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.storage.scratch import materialize

# monotonically_increasing_id stores the row's position in this many low bits and the partition id in the bits above.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``. Ties get consecutive numbers.

    Rows are range-partitioned, sorted and checkpointed with their position in the partition, so positions stay
    stable if an executor is lost. Adding the sizes of the preceding partitions gives the row number. The input
    partition id is the last range key, so that even a very large group of ties is spread over several partitions.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_position"))
    )
    partition_id = F.shiftright("_position", _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.select(
        *df.columns,
        (offset + F.col("_position") % (1 << _POSITION_BITS)).alias(output_col),
    )
