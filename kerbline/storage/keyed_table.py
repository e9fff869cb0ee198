"""A merge-on-read table of the latest row per key, for feeds that make frequent small updates to a large table."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.keyed import latest_per_key
from kerbline.plans.sizes import fits_broadcast, input_bytes
from kerbline.storage.manifest import Change
from kerbline.storage.table import MIN_RETENTION, Expiry, Table

# A base folder at least this many times the size of all deltas is cheaper to scan twice than to shuffle.
_LARGE_BASE_FACTOR = 4


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    Each upsert adds a delta folder with one row per key, and readers keep the latest row by ``sequence``.
    Batches can therefore arrive out of order or be replayed. To limit read amplification, an upsert that
    would exceed ``max_folders`` compacts the table into a single folder instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sequence: Sequence[str],
        max_folders: int = 16,
    ):
        self.keys = list(keys)
        self.sequence = list(sequence)
        self.max_folders = max_folders
        self.table = Table.create(
            spark, path, schema, keys=self.keys, sequence=self.sequence
        )

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Return the latest row per key. Filters on the key columns are pushed down to the file scan.

        While the deltas since the last compaction are small, only rows with changed keys are shuffled.
        """
        folders = self.table.folders(snapshot_id)
        if len(folders) < 2:
            return self.table.scan(folders)
        base = self.table.scan(folders[:1])
        deltas = self.table.scan(folders[1:])
        changed_keys = deltas.select(F.struct(*self.keys).alias("_changed"))
        if input_bytes(base) < _LARGE_BASE_FACTOR * input_bytes(
            deltas
        ) or not fits_broadcast(changed_keys):
            return self._newest(base.unionByName(deltas))
        is_changed = F.struct(*self.keys) == F.col("_changed")
        matched, unmatched = (
            base.join(F.broadcast(changed_keys), is_changed, how)
            for how in ("semi", "anti")
        )
        return unmatched.unionByName(self._newest(matched.unionByName(deltas)))

    def history(self) -> DataFrame:
        """Return every row version visible in some snapshot, valid from ``since`` up to but excluding ``until``.

        A key has at most one row per folder, so the folder count bounds the size of each window partition.
        """
        # Compaction removes all folders at once, so a row can only be superseded by one with the same ``until``.
        window = Window.partitionBy(*self.keys, "until").orderBy(
            "since", *map(F.desc, self.sequence)
        )
        version = F.struct(*self.sequence)
        max_prior_version = F.max(version).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.table.history()
            .repartition(*self.keys)
            .withColumn("_stale", version <= max_prior_version)
            .where("_stale IS NOT TRUE")
            .withColumn("until", F.coalesce(F.lead("since").over(window), "until"))
            .drop("_stale")
        )

    def upsert(
        self,
        df: DataFrame,
        properties: Mapping[str, object] | None = None,
        fold: bool = False,
    ) -> None:
        """Upsert a batch, which may contain several versions of a key. ``fold`` compacts the table into one folder."""
        self.commit(self.stage(df, fold), properties)

    def fold(self) -> None:
        """Compact the table into a single folder, so that reads need no merge."""
        self.upsert(self.table.scan([]), fold=True)

    def stage(self, df: DataFrame, fold: bool = False) -> Change:
        """Write a batch without committing it."""
        current_folders = self.table.refresh().folders()
        to_compact = (
            current_folders if fold or len(current_folders) >= self.max_folders else []
        )
        batch = df.select(*self.table.schema.names)
        latest = self._newest(
            batch.unionByName(self.table.scan(to_compact)) if to_compact else batch
        )
        return Change("upsert", self.table.stage(latest), set(to_compact).__contains__)

    def commit(
        self, staged: Change, properties: Mapping[str, object] | None = None
    ) -> None:
        """Commit a staged batch with optional properties, such as metrics collected during the write."""
        self.table.commit(
            Change(staged.operation, staged.add, staged.remove, properties or {})
        )

    def upsert_days(self, df: DataFrame, day: Column) -> None:
        """Backfill one snapshot per date, timestamped at midnight of that date, in a single Spark job."""
        dated = df.select(*self.table.schema.names, F.unix_date(day).alias("_day"))
        latest = latest_per_key(dated, [*self.keys, "_day"], self.sequence)
        self.table.commit(
            *(
                Change(
                    "upsert",
                    folders,
                    committed_at=datetime(1970, 1, 1) + timedelta(days=epoch_day),
                )
                for epoch_day, folders in self.table.stage_parts(
                    latest, F.col("_day")
                ).items()
            )
        )

    def expire(
        self,
        retention: timedelta = MIN_RETENTION,
        now: datetime | None = None,
        force: bool = False,
    ) -> Expiry:
        """Expire old snapshots and reclaim their storage.

        Newer snapshots still reference older batches, so the folders shared by all retained snapshots are first
        compacted into one. This drops row versions that are not visible in any retained snapshot.
        """
        retained_ids = self.table.refresh().retained(retention, now, force)
        if len(retained_ids) == len(self.table.snapshots):
            return Expiry([], [], [])
        shared_folders = set.intersection(
            *(set(self.table.folders(snapshot_id)) for snapshot_id in retained_ids)
        )
        if len(shared_folders) < 2:
            return self.table.expire(retention, now, force)
        compacted_folders = self.table.stage(
            self._newest(self.table.scan(sorted(shared_folders)))
        )
        return self.table.expire(
            retention, now, force, substitute=(shared_folders, compacted_folders)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.sequence)


def is_keyed(table: Table) -> bool:
    """Return whether the table stores row versions by key and must be read as a :class:`KeyedTable`."""
    return "keys" in table.options


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open an existing table, as a :class:`KeyedTable` if it is keyed."""
    table = Table(spark, path)
    return (
        KeyedTable(spark, path, table.schema, **table.options)
        if is_keyed(table)
        else table
    )
