"""Load the raw trip file and the zone lookup into typed tables: ``trips``, ``rejected_trips`` and ``zones``."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.keyed import latest_per_key
from kerbline.operators.numbering import with_row_number
from kerbline.plans.measures import ObservedFrame
from kerbline.session import run_concurrently
from kerbline.sources import delimited
from kerbline.sources.parquet import read_with_schema, table_path
from kerbline.sources.schemas import SCHEMAS
from kerbline.storage import writes
from kerbline.storage.scratch import output_folder
from kerbline.storage.table import Table
from kerbline.trips.raw import SOURCE_COLUMN_NAMES, select_and_rename_columns

log = logging.getLogger(__name__)

# Target types for the columns that are downcast from the raw schema.
NARROW_TYPES = {
    "passengers": "smallint",
    "distance_mi": "decimal(8,2)",
    "fare_amount": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "payment_type": "smallint",
}

# Values up to this magnitude fit every type above, so nearly all rows can skip the try_cast check.
_SAFE_CAST_BOUND = 32767


@dataclass(frozen=True)
class TripLoadResult:
    """Output tables and row counts of a load. The loaded, skipped and rejected counts sum to the rows read."""

    trips: Table
    rejects: Table
    zones: Table
    loaded: int
    skipped: int
    rejected: int
    zone_count: int


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten source columns that the load requires and standardise their names."""
    source_schema = StructType.fromDDL(SCHEMAS["trips_raw"])
    return select_and_rename_columns(
        read_with_schema(
            spark,
            path,
            StructType([source_schema[name] for name in SOURCE_COLUMN_NAMES.values()]),
        )
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet or from CSV with a header, where ``zone_name`` may be called ``Zone``."""
    if not delimited.is_csv(path):
        return read_with_schema(spark, path, SCHEMAS["zone_lookup"])
    zones = delimited.read_with_header(spark, path).withColumnRenamed(
        "zone", "zone_name"
    )
    return zones.selectExpr(
        "CAST(locationid AS bigint) AS locationid",
        "borough",
        "zone_name",
        "service_zone",
    )


def load_zones(zones: DataFrame, path: str) -> Table:
    """Deduplicate zones by ID and insert those missing from the table at ``path``."""
    valid_df = zones.withColumnRenamed("locationid", "zone_id").where(
        "zone_id IS NOT NULL"
    )
    table = Table.create(zones.sparkSession, path, valid_df.schema)
    writes.insert_missing(
        table, latest_per_key(valid_df, ["zone_id"], valid_df.columns), ["zone_id"]
    )
    return table


def load_trips(
    spark: SparkSession, trips_path: str, zones_path: str, out: str, limit: int = 0
) -> TripLoadResult:
    """Overwrite the trips under ``out`` from a raw file, loading at most ``limit`` trips (0 means no limit).

    Rows missing either zone ID are skipped. Rows that violate the target schema are written unchanged to
    ``rejected_trips`` with a reason. Trip IDs are derived from scan position, which avoids a shuffle.
    """
    if limit < 0:
        raise ValueError("the row limit must not be negative; 0 means all rows")
    raw_df = read_raw_trips(spark, trips_path).select(
        (F.monotonically_increasing_id() + 1).alias("trip_id"), "*"
    )
    has_zones = F.expr("pu_zone_id IS NOT NULL AND do_zone_id IS NOT NULL")
    reason = _reject_reason()
    is_valid = has_zones & reason.isNull()
    is_rejected = has_zones & reason.isNotNull()
    if limit:
        raw_df = _apply_load_limit(raw_df, is_valid, limit)

    observed_input = ObservedFrame(raw_df, skipped=F.count_if(~has_zones))
    typed_df = observed_input.rows.where(is_valid).withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in NARROW_TYPES.items()}
    )
    observed_valid = ObservedFrame(typed_df, loaded=F.count("*"))
    observed_rejects = ObservedFrame(
        raw_df.where(is_rejected).withColumn("reason", reason), rejected=F.count("*")
    )
    trips, rejects, zones = run_concurrently(
        spark,
        lambda: writes.publish(observed_valid.rows, f"{out}/trips"),
        lambda: writes.publish(observed_rejects.rows, f"{out}/rejected_trips"),
        lambda: load_zones(read_zones(spark, zones_path), f"{out}/zones"),
    )
    counts = {
        **observed_valid.metrics,
        **observed_input.metrics,
        **observed_rejects.metrics,
        "zone_count": zones.read().count(),
    }
    log.info(
        "%(zone_count)d zones; %(loaded)d trips loaded, %(skipped)d skipped, %(rejected)d rejected",
        counts,
    )
    return TripLoadResult(trips, rejects, zones, **counts)


def _reject_reason() -> Column:
    """Return a column describing the row's first violation of the trips schema, or null if there is none."""
    null_checks = [
        f"WHEN {name} IS NULL THEN '{name} is null'"
        for name in ("pickup_ts", "dropoff_ts")
    ]
    cast_checks = [
        f"WHEN {name} NOT BETWEEN -{_SAFE_CAST_BOUND} AND {_SAFE_CAST_BOUND} AND try_cast({name} AS {dtype}) IS NULL "
        f"THEN '{name} does not fit {dtype}'"
        for name, dtype in NARROW_TYPES.items()
    ]
    return F.expr(f"CASE {' '.join(null_checks + cast_checks)} END")


def _apply_load_limit(df: DataFrame, is_valid: Column, limit: int) -> DataFrame:
    """Truncate the input after ``limit`` valid trips. Avoids ``DataFrame.limit``, which would use a single task."""
    numbered_df = with_row_number(
        df.where(is_valid).select("trip_id"), ["trip_id"], "place"
    )
    cutoff_row = numbered_df.where(F.col("place") == limit).first()
    return df.where(F.col("trip_id") <= cutoff_row.trip_id) if cutoff_row else df


def load_trips_table(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 0
) -> DataFrame:
    """Load the raw trips and zones in ``data_dir`` into typed tables and return the loaded trips."""
    source_paths = table_path(data_dir, "trips_raw"), table_path(
        data_dir, "zone_lookup"
    )
    return load_trips(
        spark, *source_paths, output_folder(spark, out, "trips"), limit
    ).trips.read()
