"""SCD Type 2 driver dimension. City and licence class changes create a new version; phone changes do not."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.dimensions import type2
from kerbline.functions.time import moment
from kerbline.operators.checks import require_empty
from kerbline.operators.skew import HotKeys, lookup_join
from kerbline.plans.sizes import fits_broadcast
from kerbline.sources.parquet import read_table
from kerbline.storage.buckets import BucketedTable
from kerbline.storage.scratch import output_folder, short_lived_scratch
from kerbline.streaming.runner import start_foreach_batch

KEY = "driver_id"
TRACKED_COLUMNS = ("city", "licence_class")
ATTRIBUTES = (*TRACKED_COLUMNS, "phone")

# Effective timestamp of the ``drivers`` snapshot.
INITIAL_VALID_FROM = datetime(2024, 1, 1)

_RECORD_COLUMNS = (KEY, "valid_from", *ATTRIBUTES, "change_id")
_TABLE_SCHEMA = """
    driver_id bigint, valid_from timestamp_ntz, city string, licence_class string, phone string, change_id bigint,
    opens_version boolean, valid_to timestamp_ntz"""


def build_initial_records(
    drivers: DataFrame, valid_from: datetime = INITIAL_VALID_FROM
) -> DataFrame:
    """Build each driver's initial record. ``change_id`` is null, so a change at the same timestamp takes precedence."""
    records = drivers.withColumns(
        {"valid_from": moment(valid_from), "change_id": F.lit(None).cast("bigint")}
    )
    return records.select(*_RECORD_COLUMNS)


def build_change_records(changes: DataFrame) -> DataFrame:
    """Build a record for each change with a non-null ``driver_id`` and ``changed_at``."""
    valid_changes = changes.where("driver_id IS NOT NULL AND changed_at IS NOT NULL")
    return valid_changes.withColumnRenamed("changed_at", "valid_from").select(
        *_RECORD_COLUMNS
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all initial and change records from a data directory."""
    drivers = read_table(spark, data_dir, "drivers")
    changes = read_table(spark, data_dir, "driver_changes")
    return build_initial_records(drivers).unionByName(build_change_records(changes))


def mark(records: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Deduplicate driver records and mark their version boundaries."""
    return type2.mark_versions(
        records, KEY, TRACKED_COLUMNS, precedence="change_id", like=like
    )


def build_driver_versions(records: DataFrame) -> DataFrame:
    """Build the driver dimension from initial and change records."""
    return type2.build_versions(mark(records), KEY, ATTRIBUTES)


def tracked_hash() -> Column:
    """Hash the tracked columns for comparison by other systems. The hash is null if either column is null."""
    return F.upper(F.md5(F.concat(TRACKED_COLUMNS[0], F.lit("|"), TRACKED_COLUMNS[1])))


class DriverDimension:
    """The driver dimension table, updated by incremental merges.

    Records that do not open a version are stored but hidden from readers, because a late-arriving change with an
    earlier timestamp can cause one to open a version. Closed and new versions are always committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = BucketedTable(spark, path, _TABLE_SCHEMA, KEY)
        self.table = self._records.table

    def open(
        self, drivers: DataFrame, valid_from: datetime = INITIAL_VALID_FROM
    ) -> None:
        """Load an initial version for each driver, unless the table is already initialised."""
        if not self.table.refresh().snapshots:
            initial_records = build_initial_records(drivers, valid_from)
            self._records.load(
                initial_records.selectExpr(
                    "*", "true AS opens_version", "NULL AS valid_to"
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Idempotently merge changes, including late-arriving ones, into the affected drivers' history.

        Only those drivers' records are re-sorted, and only their buckets are rewritten.
        """
        incoming = build_change_records(changes)
        changed_keys = incoming.select(KEY).distinct()

        def apply_changes(existing: DataFrame) -> DataFrame:
            hot_keys = (
                None if fits_broadcast(changed_keys) else HotKeys.find(existing, [KEY])
            )
            affected, unchanged = (
                lookup_join(existing, changed_keys, [KEY], how, hot_keys)
                for how in ("semi", "anti")
            )
            combined = existing.select(*_RECORD_COLUMNS).unionByName(incoming)
            return unchanged.unionByName(
                mark(
                    affected.select(*_RECORD_COLUMNS).unionByName(incoming),
                    like=combined,
                )
            )

        with short_lived_scratch(self.table.spark):
            self._records.rewrite(changed_keys, apply_changes)

    def follow(self, changes: DataFrame) -> None:
        """Merge new changes from a stream, resuming from the last checkpoint even after a restart."""
        start_foreach_batch(
            changes, lambda batch, _batch_id: self.merge(batch), self.table.progress
        )

    def read(self) -> DataFrame:
        """Return one row per driver version."""
        return type2.build_versions(self.table.read(), KEY, ATTRIBUTES)

    def check(self) -> None:
        """Raise unless every driver has exactly one current version."""
        current_counts = (
            self.read().groupBy(KEY).agg(F.count_if("is_current").alias("current_rows"))
        )
        require_empty(
            current_counts.where("current_rows != 1"),
            "each driver has exactly one current version",
        )


def build_dimension(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DriverDimension:
    """Initialise the dimension table from the drivers in a data directory, then merge the driver changes."""
    dimension = DriverDimension(spark, output_folder(spark, out, "dimension"))
    dimension.open(read_table(spark, data_dir, "drivers"))
    dimension.merge(read_table(spark, data_dir, "driver_changes"))
    return dimension


def driver_dimension_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 driver dimension, merge incoming records, validate it and return its versions."""
    dimension = build_dimension(spark, data_dir, out)
    dimension.check()
    hash_col = tracked_hash().alias("tracked_hash")
    return dimension.read().select(
        KEY, "valid_from", "valid_to", *ATTRIBUTES, hash_col, "is_current"
    )


def driver_dimension_type1_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver dimension with each driver's latest phone number in every version (SCD Type 1)."""
    marked = type2.overwrite_history(
        mark(read_records(spark, data_dir)), KEY, ["phone"]
    )
    return type2.build_versions(marked, KEY, ATTRIBUTES)


def dimension_version_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the dimension table, then check that each driver has one current version and no gaps or overlaps."""
    return type2.check_versions(build_dimension(spark, data_dir, out).read(), KEY)
