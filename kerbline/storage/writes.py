"""Write operations for a :class:`~kerbline.storage.table.Table`. Each is one Spark write and one commit."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kerbline.operators.keyed import upsert
from kerbline.operators.partitioning import rebalance_for_write
from kerbline.storage.manifest import Change
from kerbline.storage.table import CommitConflict, Table, partition_value

log = logging.getLogger(__name__)

Properties = Mapping[str, object] | None

_MAX_ATTEMPTS = 5

# Broadcast the keys of batches up to this row count, to avoid shuffling the table when looking for matches.
_MAX_BROADCAST_KEYS = 1_000_000


def append(table: Table, df: DataFrame, properties: Properties = None) -> None:
    """Append rows. Not idempotent: repeating the call writes duplicates."""
    table.commit(Change("append", _stage(table, df), properties=properties or {}))


def append_batches(table: Table, df: DataFrame, batch_id: Column) -> None:
    """Append one snapshot, with its own files, for each value of the integer ``batch_id``, in order."""
    table.commit(
        *(
            Change("append", folders)
            for folders in table.stage_parts(df, batch_id).values()
        )
    )


def overwrite(table: Table, df: DataFrame, properties: Properties = None) -> None:
    """Replace all rows. ``df`` may be derived from the table itself."""
    folders = _stage(table, df)
    table.commit(Change("overwrite", folders, lambda folder: True, properties or {}))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Table:
    """Overwrite the table at ``path`` with ``df``, creating the table if it does not exist."""
    table = Table.create(df.sparkSession, path, df.schema, partition_by)
    overwrite(table, df)
    return table


def overwrite_partitions(table: Table, df: DataFrame) -> set[str | None]:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return their values.

    This cannot empty a partition, since ``df`` would have no rows for it; use :func:`replace_where` instead.
    """
    folders = _stage(table, df)
    replaced = {partition_value(folder) for folder in folders}
    table.commit(
        Change("overwrite", folders, lambda folder: partition_value(folder) in replaced)
    )
    return replaced


def merge(
    table: Table, source: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> None:
    """Upsert ``source``, whose keys must be unique, rewriting only the folders that contain a matching key."""

    def attempt() -> None:
        affected_folders = _find_matching_folders(
            table, lambda target: filter_by_batch_keys(target, source, keys)
        )
        merged = (
            upsert(table.scan(affected_folders), source, keys, update)
            if affected_folders
            else source
        )
        _rewrite(table, "merge", affected_folders, merged)

    _with_retries(table, attempt)


def insert_missing(
    table: Table, source: DataFrame, keys: Sequence[str], properties: Properties = None
) -> None:
    """Insert rows whose key is not yet in the table, without rewriting any files. Source keys must be unique."""

    def attempt() -> None:
        target = (
            _prune_by_key_range(table.read(), source, keys)[0]
            if table.folders()
            else None
        )
        _rewrite(
            table,
            "insert",
            [],
            source if target is None else source.join(target, list(keys), "anti"),
            properties,
        )

    _with_retries(table, attempt)


def rewrite(
    table: Table,
    func: Callable[[DataFrame], DataFrame],
    partitions: Collection[str] | None = None,
) -> None:
    """Rewrite the whole table, or only the given ``partitions``, by applying ``func`` to the existing rows."""

    def attempt() -> None:
        affected_folders = partition_folders(table, partitions)
        _rewrite(table, "rewrite", affected_folders, func(table.scan(affected_folders)))

    _with_retries(table, attempt)


def replace_where(
    table: Table,
    condition: Column,
    df: DataFrame,
    partitions: Collection[str] | None = None,
) -> None:
    """Replace the rows that match ``condition`` with ``df``, which may be empty.

    Only folders with matching rows are rewritten. If ``partitions`` is given, only those are scanned for matches.
    """

    def attempt() -> None:
        affected_folders = _find_matching_folders(
            table, lambda target: target.where(condition), partitions
        )
        unmatched = table.scan(affected_folders).where(~condition.eqNullSafe(True))
        _rewrite(
            table,
            "replace",
            affected_folders,
            df.unionByName(unmatched) if affected_folders else df,
        )

    _with_retries(table, attempt)


def delete(table: Table, condition: Column) -> None:
    """Delete the rows that match ``condition``, rewriting only the folders that contain them."""

    def attempt() -> None:
        affected_folders = _find_matching_folders(
            table, lambda target: target.where(condition)
        )
        _rewrite(
            table,
            "delete",
            affected_folders,
            table.scan(affected_folders).where(~condition.eqNullSafe(True)),
        )

    _with_retries(table, attempt)


def partition_folders(table: Table, partitions: Collection[str] | None) -> list[str]:
    """Return the current folders of the given partitions, or of the whole table if ``partitions`` is None."""
    return [
        folder
        for folder in table.folders()
        if partitions is None or partition_value(folder) in partitions
    ]


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``batch``."""
    pruned, batch_size = _prune_by_key_range(df, batch, keys)
    batch_keys = batch.select(*keys)
    return pruned.join(
        F.broadcast(batch_keys) if batch_size <= _MAX_BROADCAST_KEYS else batch_keys,
        list(keys),
        "semi",
    )


def _stage(table: Table, df: DataFrame) -> list[str]:
    return table.stage(rebalance_for_write(df, table.partition_by))


def _prune_by_key_range(
    df: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` filtered to the source's range of the first key, along with the source row count.

    The filter applies only to an integer key, and lets the scan skip data using Parquet min/max statistics.
    """
    min_key, max_key, source_count = source.agg(
        F.min(keys[0]), F.max(keys[0]), F.count("*")
    ).first()
    is_integer = isinstance(source.schema[keys[0]].dataType, IntegralType)
    return (
        df.where(F.col(keys[0]).between(min_key, max_key)) if is_integer else df
    ), source_count


def _find_matching_folders(
    table: Table,
    row_filter: Callable[[DataFrame], DataFrame],
    partitions: Collection[str] | None = None,
) -> list[str]:
    """Return the current folders that contain at least one row selected by ``row_filter``."""
    folders = partition_folders(table, partitions)
    if not folders:
        return []
    matches = (
        row_filter(table.scan(folders, _folder=table.folder_key()))
        .select("_folder")
        .distinct()
    )
    folder_keys = {row[0] for row in matches.collect()}
    return [folder for folder in folders if table.key_of(folder) in folder_keys]


def _rewrite(
    table: Table,
    operation: str,
    old_folders: Collection[str],
    df: DataFrame,
    properties: Properties = None,
) -> None:
    base_id = table.current_id
    new_folders = _stage(table, df)
    try:
        table.commit(
            Change(
                operation, new_folders, set(old_folders).__contains__, properties or {}
            ),
            based_on=base_id,
        )
    except CommitConflict:
        table.discard(new_folders)
        raise


def _with_retries(table: Table, attempt: Callable[[], None]) -> None:
    """Run ``attempt`` against the latest snapshot, retrying when a concurrent writer causes a commit conflict."""
    for retries_left in reversed(range(_MAX_ATTEMPTS)):
        table.refresh()
        try:
            return attempt()
        except CommitConflict:
            if not retries_left:
                raise
            log.info("another writer changed %s; trying again", table.path)
