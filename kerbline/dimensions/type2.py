"""Generic SCD Type 2 helpers that turn timestamped records into versions valid over ``[valid_from, valid_to)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import to_micros
from kerbline.operators.checks import check_result
from kerbline.operators.keyed import latest_per_key
from kerbline.operators.sequences import Sequences, next_non_null, previous_non_null
from kerbline.operators.skew import lookup_join
from kerbline.storage.scratch import materialize


def _with_valid_from_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("_at", to_micros("valid_from"))


def _build_timeline(df: DataFrame, key: str) -> Sequences:
    return Sequences(_with_valid_from_micros(df), [key], ["_at"])


def mark_versions(
    records: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    precedence: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate records and add an ``opens_version`` flag and ``valid_to``, the start of the next version.

    For each key and ``valid_from``, the record with the highest ``precedence`` is kept. It opens a version if it
    is the key's first record or any tracked column differs from the previous record (null-safe comparison).
    If ``records`` is expensive to compute, pass a cheaper, similar DataFrame as ``like`` for hot key detection.
    """
    timestamped = _with_valid_from_micros(records)
    timeline = _build_timeline(records if like is None else like, key)
    deduped = latest_per_key(timestamped, [key, "_at"], [precedence]).withColumn(
        "_tracked", F.struct(*tracked_columns)
    )
    with_previous = timeline.scan(
        timeline.prepare(deduped), _before=previous_non_null("_tracked")
    )
    has_changed = ~F.col("_tracked").eqNullSafe(F.col("_before"))
    marked = with_previous.select(
        *timestamped.columns,
        F.when(has_changed, F.col("valid_from")).alias("_opens_at")
    )
    with_valid_to = timeline.scan(
        timeline.prepare(marked), valid_to=next_non_null("_opens_at")
    )
    return with_valid_to.select(
        *records.columns,
        F.col("_opens_at").isNotNull().alias("opens_version"),
        "valid_to"
    )


def build_versions(marked: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return one row per version, with the attributes of the record that opened it."""
    versions = marked.where("opens_version")
    return versions.selectExpr(
        key, "valid_from", "valid_to", *attributes, "valid_to IS NULL AS is_current"
    )


def overwrite_history(marked: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite the given columns in all of a key's records with the values from its latest record (SCD Type 1)."""
    materialized = materialize(marked)
    latest = materialized.groupBy(key).agg(
        *(F.max_by(name, "valid_from").alias(name) for name in columns)
    )
    return lookup_join(materialized.drop(*columns), latest, [key]).select(
        *marked.columns
    )


def with_previous_version(
    dimension: DataFrame, key: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the given columns from the previous version, or null for a key's first version."""
    timestamped = _with_valid_from_micros(dimension).withColumn(
        "_own", F.struct(*columns)
    )
    return (
        _build_timeline(dimension, key)
        .scan(timestamped, **{output_col: previous_non_null("_own")})
        .select(*dimension.columns, output_col)
    )


def check_versions(dimension: DataFrame, key: str) -> DataFrame:
    """Summarise each key's versions and check that exactly one is current and there are no gaps or overlaps."""
    version_stats = (
        _build_timeline(dimension, key)
        .scan(_with_valid_from_micros(dimension), next_from=next_non_null("valid_from"))
        .groupBy(key)
        .agg(
            F.count("*").alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("current_since"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(~F.col("valid_to").eqNullSafe(F.col("next_from"))).alias(
                "breaks"
            ),
        )
    )
    return version_stats.select(
        "*", check_result(F.expr("current_rows = 1 AND breaks = 0"))
    )
