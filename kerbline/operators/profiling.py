"""Data profiling to guide the choice of join strategy or table layout: selectivity, skew and hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.operators.ranking import top

# Sketches are merged in this many groups first, so that no single task merges a sketch from every input partition.
_MERGE_GROUPS = 256


def selectivity(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Compute the matching row count and selectivity of each named filter in a single scan."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(cond).alias(name) for name, cond in filters.items()),
    )
    return counts_df.unpivot(
        "total_rows", list(filters), "filter_name", "matching_rows"
    ).select(
        "filter_name",
        "matching_rows",
        "total_rows",
        F.try_divide("matching_rows", "total_rows").alias("selectivity"),
    )


def top_keys(df: DataFrame, key: str, limit: int, count_col: str = "rows") -> DataFrame:
    """Return the most frequent keys, ranked by ``place``. Ties are broken by ascending key, nulls last."""
    return top(
        df.groupBy(key).agg(F.count("*").alias(count_col)),
        limit,
        [F.desc(count_col), F.asc_nulls_last(key)],
    )


def key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``key_column`` and ``key_value`` in a single scan. The columns must share a type."""
    unpivoted_df = df.select(*columns).unpivot(
        [], list(columns), "key_column", "key_value"
    )
    return unpivoted_df.groupBy("key_column", "key_value").agg(
        F.count("*").alias("rows")
    )


def key_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each candidate key's skew: its top value's row count relative to the median count and to the total.

    The exact median keeps one counter per distinct count, and n rows have at most sqrt(2n) distinct counts.
    """
    return (
        key_counts(df, columns)
        .groupBy("key_column")
        .agg(
            F.count("*").alias("key_count"),
            F.max("rows").alias("max_rows"),
            F.median("rows").alias("median_rows"),
            (F.max("rows") / F.median("rows")).alias("skew_ratio"),
            (F.max("rows") / F.sum("rows")).alias("top_share"),
        )
    )


def partition_balance(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """For each candidate key, return its top value's row count and the rows per partition under hash partitioning."""
    partition_id = F.pmod(F.xxhash64("key_value"), F.lit(num_partitions))
    partition_sizes = F.array(
        *(
            total(F.when(partition_id == index, F.col("rows")))
            for index in range(num_partitions)
        )
    )
    return (
        key_counts(df, columns)
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("*").alias("key_count"),
            F.max("rows").alias("max_rows"),
            (F.max("rows") / F.sum("rows")).alias("top_share"),
            partition_sizes.alias("partition_rows"),
        )
    )


def frequent_keys(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find values that account for about ``share`` of the rows or more, using frequent-item sketches in a single scan.

    Every value that reaches ``share`` is reported, and none below half of it. The estimation error is less than
    a tenth of ``share``, and only sketches are shuffled, regardless of cardinality.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = 20 * top_k
    sketches_df = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(
                name
            )
            for name in columns
        ),
    )
    estimates_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(`{name}`), {top_k})"
            ).alias(name)
            for name in columns
        ),
    )
    return (
        estimates_df.unpivot("_rows", list(columns), "key_column", "items")
        .select("key_column", "_rows", F.inline("items"))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * share * F.col("_rows"))
        )
        .select(
            "key_column",
            F.col("item").alias("key_value"),
            F.col("count").alias("rows_estimate"),
        )
    )
