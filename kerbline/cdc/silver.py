"""Silver layer: current trip state, merged from CDC events that may be duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.cdc.changes import RECORD_FIELDS, get_current_state, read_changes
from kerbline.operators.checks import require_empty, require_unique
from kerbline.session import run_concurrently
from kerbline.storage.keyed_table import KeyedTable
from kerbline.storage.scratch import output_folder
from kerbline.streaming.runner import start_foreach_batch

_SCHEMA = """
    trip_id bigint, pu_zone_id bigint, fare double, status string, updated_at timestamp_ntz, lsn bigint,
    is_deleted boolean"""


def to_row_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to row versions. Deletes become tombstones with null fields and ``is_deleted`` set."""
    fields = [
        f"IF(op = 'd', NULL, after_row.{name}) AS {name}" for name in RECORD_FIELDS
    ]
    return changes.selectExpr(
        "trip_id", *fields, "lsn", "op = 'd' AS is_deleted", "committed_at"
    )


class SilverTrips(KeyedTable):
    """Silver table storing the latest version of each trip.

    Deleted trips are kept as tombstones so that an older, late-arriving update cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, keys=["trip_id"], sequence=["lsn"])

    def merge(self, changes: DataFrame, fold: bool = False) -> None:
        """Upsert a batch of changes in a single commit."""
        self.upsert(to_row_versions(changes), fold=fold)

    def follow(self, changes: DataFrame) -> None:
        """Merge new changes from a stream, resuming from the last checkpoint even after a restart."""
        start_foreach_batch(
            changes, lambda batch, _batch_id: self.merge(batch), self.table.progress
        )

    def current(self, snapshot_id: int | None = None) -> DataFrame:
        """Return the non-deleted trips in the given snapshot, or in the latest one by default."""
        return self.read(snapshot_id).where(~F.col("is_deleted")).drop("is_deleted")

    def check(self, changes: DataFrame) -> None:
        """Raise if the table has duplicate trips or trips that are deleted according to the full CDC feed."""
        trips = self.current()
        orphans = trips.join(get_current_state(changes), "trip_id", "anti")
        run_concurrently(
            self.table.spark,
            lambda: require_unique(trips, ["trip_id"], "the silver table"),
            lambda: require_empty(
                orphans, "no deleted trip remains in the silver table"
            ),
        )


def cdc_silver_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the initial snapshot, merge inserts, updates and deletes, then validate and return the current trips."""
    changes = read_changes(spark, data_dir)
    silver = SilverTrips(spark, output_folder(spark, out, "silver"))
    silver.merge(changes.where("op = 'r'"))
    silver.merge(changes.where("op != 'r'"), fold=True)
    silver.check(changes)
    return silver.current()
