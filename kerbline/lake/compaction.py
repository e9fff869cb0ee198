"""Small-file compaction that preserves every row and does not disrupt concurrent readers."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.functions.numbers import money_total
from kerbline.operators.checks import DataQualityError
from kerbline.plans.sizes import MEGABYTE
from kerbline.session import total_cores, run_concurrently
from kerbline.sources.inventory import folder_sizes, partition_sizes
from kerbline.sources.literals import literal_rows
from kerbline.storage.keyed_table import is_keyed
from kerbline.storage.manifest import Change
from kerbline.storage.table import CommitConflict, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 * MEGABYTE


@dataclass(frozen=True)
class _PartitionRewrite:
    """Compaction plan for the folders of small files in one partition."""

    value: str | None
    folder_keys: Sequence[str]
    files_before: int
    files_after: int


def compact(
    table: Table, sum_columns: Sequence[str] = (), target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each partition's small files into files of about ``target_bytes`` and commit a new snapshot.

    Folders whose files average at least half that size are skipped, so the cost scales with newly added data.
    New files are written alongside the old ones, which remain available to earlier readers until they expire.
    The commit happens only if the row count, the exact sums of ``sum_columns`` and a content hash are unchanged.
    """
    if is_keyed(table):
        raise ValueError(
            f"{table.path} holds versions of keys, so it is to be folded, not compacted"
        )
    base_snapshot_id = table.refresh().current_id
    plan = [
        rewrite
        for rewrite in _plan_rewrites(table, target_bytes)
        if rewrite.files_after < rewrite.files_before
    ]
    folder_keys = {key for rewrite in plan for key in rewrite.folder_keys}
    old_folders = [
        folder for folder in table.folders() if table.key_of(folder) in folder_keys
    ]
    source_df = table.scan(old_folders)
    new_folders, expected = run_concurrently(
        table.spark,
        lambda: (
            table.stage(_repartition_by_output_file(table, source_df, plan))
            if plan
            else []
        ),
        lambda: compute_fingerprint(source_df, sum_columns),
    )
    try:
        if (
            actual := compute_fingerprint(table.scan(new_folders), sum_columns)
        ) != expected:
            raise DataQualityError(
                f"compacting {table.path} would turn {expected} into {actual}"
            )
        table.commit(
            Change("compact", new_folders, set(old_folders).__contains__),
            based_on=base_snapshot_id,
        )
    except (DataQualityError, CommitConflict):
        table.discard(new_folders)
        raise
    log.info(
        "compacted %d files of %s",
        sum(rewrite.files_before for rewrite in plan),
        table.path,
    )


def _plan_rewrites(table: Table, target_bytes: int) -> Iterator[_PartitionRewrite]:
    by_partition = defaultdict(list)
    for folder in (
        folder_sizes(table)
        .where(2 * F.col("total_bytes") < target_bytes * F.col("data_files"))
        .collect()
    ):
        by_partition[folder.partition].append(
            (folder.folder_key, folder.data_files, folder.total_bytes)
        )
    for partition_value, folders in by_partition.items():
        folder_keys, file_counts, sizes = zip(*folders, strict=True)
        yield _PartitionRewrite(
            partition_value,
            folder_keys,
            sum(file_counts),
            math.ceil(sum(sizes) / target_bytes),
        )


def compute_fingerprint(df: DataFrame, sum_columns: Sequence[str] = ()) -> Row:
    """Return an order-independent fingerprint: the row count, a content hash and the sums of ``sum_columns``."""
    content_hash = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("content")
    return df.agg(
        F.count("*").alias("rows"),
        content_hash,
        *(F.sum(name).alias(name) for name in sum_columns),
    ).first()


def _repartition_by_output_file(
    table: Table, df: DataFrame, plan: Sequence[_PartitionRewrite]
) -> DataFrame:
    """Distribute each table partition's rows across a contiguous range of tasks, one per output file.

    A single partition with at least one output file per core can be coalesced instead, which avoids a shuffle.
    """
    if (
        len(plan) == 1
        and total_cores(table.spark) <= plan[0].files_after <= df.rdd.getNumPartitions()
    ):
        return df.coalesce(plan[0].files_after)
    offsets = list(accumulate((rewrite.files_after for rewrite in plan), initial=0))
    task_ranges = literal_rows(
        table.spark,
        [
            (rewrite.value, offset, rewrite.files_after)
            for rewrite, offset in zip(plan, offsets, strict=False)
        ],
        "_value string, _first int, _tasks int",
    )
    salted = df.withColumn("_turn", F.xxhash64(F.monotonically_increasing_id()))
    task_id = F.col("_first") + F.pmod("_turn", "_tasks").cast("int")
    return salted.join(
        task_ranges, table.partition_text().eqNullSafe(F.col("_value"))
    ).repartitionById(offsets[-1], task_id)


def compact_trips(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a date-partitioned trips table. Return per-date file counts before and after, and final trip totals."""
    before = partition_sizes(table.refresh()).selectExpr(
        "date(partition) AS day", "data_files AS files_before"
    )
    compact(table, ["fare_amount"], target_bytes)
    after = (
        table.scan(table.folders(), file=F.col("_metadata.file_name"))
        .groupBy("dt")
        .agg(
            F.count_distinct("file").alias("files_after"),
            F.count("*").alias("row_count"),
            F.count_distinct("trip_id").alias("trip_ids"),
            money_total("fare_amount").alias("total_fare"),
        )
    )
    return (
        before.join(after, F.expr("day <=> dt"))
        .drop("dt")
        .withColumnRenamed("day", "dt")
    )
