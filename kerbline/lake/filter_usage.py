"""Recommend partition and sort columns from the filter predicates in a query log.

Column names are matched with regular expressions instead of a SQL parser. This works for any dialect and is accurate
enough for usage counts, but also counts same-named columns from other tables in the same query.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.storage.scratch import materialize

# Below this range, partition pruning skips little data; above it, partitioning produces small files.
PARTITION_CARDINALITY_RANGE = (8, 4000)

_LITERALS_AND_COMMENTS = (
    r"'(?:[^']++|'')*+'|--[^\n]*+|/\*(?s:.*?)\*/|[0-9](?<!\w.)[0-9.]*+"
)
_SELECT_LISTS = r"(?s)\bselect\b.*?\bfrom\b"
_CLAUSE_TERMINATORS = (
    r"group\s+by|order\s+by|having|limit|qualify|window|union|intersect|except"
)
_WHERE_CLAUSES = rf"(?s)\bwhere\b(.*?)(?=\b(?:{_CLAUSE_TERMINATORS})\b|;|\z)"

# Patterns by predicate type. Wrapping a column in a function prevents partition pruning and row-group skipping.
_USAGE_PATTERNS = {
    "queries": r"\b{column}\b",
    "equality": r"\b{column}\s*(?:=|\bin\b)|(?<![<>!])=\s*(?:\w+\.)?{column}\b",
    "range": r"\b{column}\s*(?:<(?!>)|>|\bbetween\b)|(?<!<)[<>]=?\s*(?:\w+\.)?{column}\b",
    "inside_function": r"\b(?!(?:and|or|not|in|exists)\b)\w+\([^()]*\b{column}\b",
}


def analyse_filter_usage(
    query_log: DataFrame,
    table: str,
    columns: Sequence[str],
    text_col: str = "query_text",
) -> DataFrame:
    """Return the count and share of queries on ``table`` that filter on each column, with counts by predicate type."""
    # Stripping literals reduces millions of queries to a few templates, so only those need to be searched.
    templates_df = materialize(
        query_log.groupBy(
            F.regexp_replace(text_col, _LITERALS_AND_COMMENTS, " ").alias("shape")
        ).count()
    )
    normalised_sql = F.translate(F.lower("shape"), '"`', "")
    references_table = normalised_sql.rlike(
        rf"(?:\bfrom|\bjoin|,)\s+(?:\w+\.)*{re.escape(table.lower())}\b"
    )
    where_clauses = F.regexp_extract_all(
        F.regexp_replace(normalised_sql, _SELECT_LISTS, " "), F.lit(_WHERE_CLAUSES), 1
    )
    filters_df = templates_df.where(references_table).select(
        F.array_join(where_clauses, " ; ").alias("filters"), "count"
    )

    def build_usage_flags(column: str) -> Column:
        patterns = {
            usage: pattern.format(column=re.escape(column.lower()))
            for usage, pattern in _USAGE_PATTERNS.items()
        }
        flags = (
            F.col("filters").rlike(pattern).alias(usage)
            for usage, pattern in patterns.items()
        )
        return F.struct(F.lit(column).alias("column_name"), *flags)

    counts = {
        usage: total(F.when(F.col(usage), F.col("count"))) for usage in _USAGE_PATTERNS
    }
    return (
        filters_df.select("count", F.inline(F.array(*map(build_usage_flags, columns))))
        .groupBy("column_name")
        .agg(
            *(count.alias(usage) for usage, count in counts.items()),
            (counts["queries"] / total("count")).alias("share"),
        )
    )


def recommend_layout(query_log: DataFrame, df: DataFrame, table: str) -> DataFrame:
    """Return :func:`analyse_filter_usage` for a table's columns, with ``distinct_values`` and ``advice`` added.

    Recommends partitioning by the most frequently filtered column of moderate cardinality (timestamps are counted
    as dates) and sorting by the most frequently filtered remaining column. A third column would not benefit.
    """
    value_cols = (
        F.col(name).cast("date") if dtype.startswith("timestamp") else F.col(name)
        for name, dtype in df.dtypes
    )
    cardinality_df = df.agg(
        F.array(*map(F.approx_count_distinct, value_cols)).alias("counts")
    ).select(
        F.explode(F.map_from_arrays(F.lit(df.columns), "counts")).alias(
            "column_name", "distinct_values"
        )
    )
    # An unpartitioned window is safe here because there is only one row per column.
    global_window = Window.partitionBy()

    def is_most_filtered(is_eligible: Column) -> Column:
        ranking_key = F.when(
            is_eligible & (F.col("queries") > 0),
            F.struct("queries", "distinct_values", "column_name"),
        )
        return F.col("column_name").eqNullSafe(
            F.max_by("column_name", ranking_key).over(global_window)
        )

    usage_df = analyse_filter_usage(query_log, table, df.columns).join(
        cardinality_df, "column_name"
    )
    flagged_df = usage_df.withColumn(
        "partition",
        is_most_filtered(
            F.col("distinct_values").between(*PARTITION_CARDINALITY_RANGE)
        ),
    )
    advice = (
        F.when(F.col("partition"), "partition")
        .when(is_most_filtered(~F.col("partition")), "sort")
        .otherwise("none")
    )
    return flagged_df.select(*usage_df.columns, advice.alias("advice"))
