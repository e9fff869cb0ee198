"""A maintenance drill that verifies, on a real table, that a delete can be rolled back and storage reclaimed."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import money_total
from kerbline.lake.compaction import compact
from kerbline.operators.checks import DataQualityError, require_raises
from kerbline.plans.executed import scan_summary
from kerbline.sources.literals import literal_rows
from kerbline.storage import writes
from kerbline.storage.table import Table, UnknownSnapshot

log = logging.getLogger(__name__)

_STAGE_METRICS_SCHEMA = "stage string, row_count bigint, total_fare decimal(20,2), data_files bigint, snapshots bigint"


def run_maintenance_drill(
    table: Table, delete_condition: Column, amount_col: str = "fare_amount"
) -> DataFrame:
    """Compact a table, delete rows, roll back the delete and expire old snapshots, returning metrics for each stage.

    The table keeps its original rows but only one snapshot remains, so run this on a copy.
    """
    stage_metrics = {"loaded": _measure(table, amount_col)}

    compact(table, [amount_col])
    compacted_snapshot_id = table.current_id
    stage_metrics["compacted"] = _measure(table, amount_col)

    writes.delete(table, delete_condition)
    stage_metrics["deleted"] = _measure(table, amount_col)

    table.rollback(compacted_snapshot_id)
    stage_metrics["rolled_back"] = _measure(table, amount_col)
    if stage_metrics["rolled_back"][:2] != stage_metrics["loaded"][:2]:
        raise DataQualityError(
            f"the rollback did not restore {table.path}, so its history is kept: {stage_metrics}"
        )

    table.expire(timedelta(0), force=True)
    stage_metrics["expired"] = _measure(table, amount_col)
    require_raises(
        lambda: table.rollback(compacted_snapshot_id),
        UnknownSnapshot,
        "a rollback to an expired snapshot",
    )
    return literal_rows(
        table.spark,
        [(stage, *metrics) for stage, metrics in stage_metrics.items()],
        _STAGE_METRICS_SCHEMA,
    )


def _measure(table: Table, amount_col: str) -> tuple:
    totals_df = table.read().agg(F.count("*"), money_total(amount_col))
    ((row_count, total_fare),) = totals_df.collect()
    scan_metrics = scan_summary(totals_df)
    avg_file_bytes = scan_metrics.file_bytes // max(1, scan_metrics.files)
    log.info(
        "snapshot %d: %d rows in %d files of %d bytes on average",
        table.current_id,
        row_count,
        scan_metrics.files,
        avg_file_bytes,
    )
    return row_count, total_fare, scan_metrics.files, len(table.snapshots)
