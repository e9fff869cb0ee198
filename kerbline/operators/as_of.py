"""As-of join: match each fact to the latest version of its key at the fact's timestamp.

A join on the key with a range condition would pair every fact of a key with every one of its versions. Instead,
facts and versions are unioned into one sequence per key and the versions are forward-filled. This takes a single
sort of both inputs, and hot keys are split into time ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import to_micros
from kerbline.operators.keyed import union_all
from kerbline.operators.sequences import Sequences, previous_non_null
from kerbline.operators.skew import row_hash

_VERSION_SORT_ORDER = -1
_FACT_SALT_BUCKETS = 1 << 16


def with_versions(
    facts: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    /,
    **tables: DataFrame,
) -> DataFrame:
    """Add a struct column per named table: the key's latest version with ``valid_from_col <= time_col``, or null.

    Each table must have at most one version per key and timestamp. Facts with a null key or timestamp are dropped.
    """
    # Facts sort after versions with the same timestamp. Salting lets even facts that share a timestamp be split up.
    salt = F.pmod(row_hash(facts), F.lit(_FACT_SALT_BUCKETS)).cast("int")
    fact_events = facts.where(
        F.col(key).isNotNull() & F.col(time_col).isNotNull()
    ).select("*", to_micros(time_col).alias("_at"), salt.alias("_turn"))
    version_events = union_all(
        [
            _versions_to_events(table, key, valid_from_col, name)
            for name, table in tables.items()
        ],
        fill=True,
    )
    events = union_all([fact_events, version_events], fill=True)
    filled_df = Sequences(events, [key], ["_at", "_turn"]).scan(
        events,
        bearing=version_events,
        **{name: previous_non_null(f"_new_{name}") for name in tables},
    )
    return filled_df.where(F.col("_turn") != _VERSION_SORT_ORDER).select(
        *facts.columns, *tables
    )


def _versions_to_events(
    versions: DataFrame, key: str, valid_from_col: str, name: str
) -> DataFrame:
    attributes = F.struct(*(column for column in versions.columns if column != key))
    return versions.where(F.col(valid_from_col).isNotNull()).select(
        key,
        to_micros(valid_from_col).alias("_at"),
        F.lit(_VERSION_SORT_ORDER).alias("_turn"),
        attributes.alias(f"_new_{name}"),
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each fact to its key's latest version with ``valid_from_col <= time_col``, dropping unmatched facts."""
    matched_df = with_versions(
        facts, key, time_col, valid_from_col, _version=versions
    ).where("_version IS NOT NULL")
    return matched_df.select(*facts.columns, "_version.*")
