"""Register existing Parquet directories as external tables and keep their partition metadata in sync."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.sources.parquet import limit_listing_parallelism
from kerbline.storage import files


@dataclass(frozen=True)
class PartitionSync:
    """Partition folders, written like ``dt=2024-01-05``, by what a sync did to their registration."""

    added: list[str]
    dropped: list[str]
    kept: list[str]


def table_name_for(prefix: str, location: str) -> str:
    """Build a deterministic table name that is unique to a location."""
    return f"{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so dropping it could lose data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create an external table over existing files, replacing any external table with the same name."""
    unregister_table(spark, name)
    columns_ddl = schema if isinstance(schema, str) else schema.toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})"
        if partition_by
        else ""
    )
    escaped_location = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION '{escaped_location}'",
        args={"name": name},
    )
    if partition_by:
        _repair_table(spark, name)
    return spark.table(name)


def list_partitions(spark: SparkSession, name: str) -> set[str]:
    """Return the partitions registered in the catalog for a table."""
    return {
        row[0]
        for row in spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name}
        ).collect()
    }


def sync_partitions(spark: SparkSession, name: str) -> PartitionSync:
    """Sync the catalog with partition directories that other writers have added or removed."""
    before = list_partitions(spark, name)
    _repair_table(spark, name)
    after = list_partitions(spark, name)
    return PartitionSync(
        sorted(after - before), sorted(before - after), sorted(before & after)
    )


def _repair_table(spark: SparkSession, name: str) -> None:
    with limit_listing_parallelism(spark):
        spark.sql(
            "MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
        )
