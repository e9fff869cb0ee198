"""Key-based operators: latest record per key, upsert, duplicate detection and table diff."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill``, missing columns are allowed and filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the target after a ``MERGE``: update ``update_cols`` on matched rows, even to null, and insert the rest.

    Both sides must have the same columns and unique keys.
    """
    value_cols = [name for name in target.columns if name not in keys]
    joined_df = target.select(*keys, F.struct(*value_cols).alias("_old")).join(
        source.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )

    def build_merge_expr(name: str) -> str:
        preferred, fallback = (
            ("_new", "_old") if name in update_cols else ("_old", "_new")
        )
        return f"IF({preferred} IS NOT NULL, {preferred}.`{name}`, {fallback}.`{name}`) AS `{name}`"

    return joined_df.selectExpr(
        *(
            f"`{name}`" if name in keys else build_merge_expr(name)
            for name in target.columns
        )
    )


def diff_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two copies of a table, with each side's row as a struct.

    ``left`` or ``right`` is null where that side is missing the key. The comparison is null-safe.
    """
    value_cols = [name for name in left.columns if name not in keys]
    joined_df = left.select(*keys, F.struct(*value_cols).alias("left")).join(
        right.select(*keys, F.struct(*value_cols).alias("right")), list(keys), "full"
    )
    return joined_df.where(~F.col("left").eqNullSafe(F.col("right")))
