"""Reconcile trip replicas against the source state derived from the CDC feed, and check the feed for gaps."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.cdc.changes import get_current_state, is_live, read_changes
from kerbline.functions.numbers import to_money, total
from kerbline.functions.time import moment
from kerbline.operators.checks import check_result
from kerbline.operators.keyed import diff_by_key, union_all
from kerbline.operators.sequences import Sequences, previous_non_null
from kerbline.sources.parquet import read_table


def count_orphaned_trips(
    replicas: Mapping[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Count the trips in each replica that were deleted from the source or never appeared in it.

    Unions the source and replica ids and aggregates once to avoid an anti-join per replica.
    """
    datasets = [get_current_state(changes), *replicas.values()]
    tagged = union_all(
        [
            df.select("trip_id", F.lit(index).alias("holder"))
            for index, df in enumerate(datasets)
        ]
    )
    presence = tagged.groupBy("trip_id").agg(
        *(
            F.bool_or(F.col("holder") == index).alias(f"in_{index}")
            for index in range(len(datasets))
        )
    )
    results = [
        F.struct(
            F.lit(name).alias("copy_name"),
            F.lit("orphaned_deletes").alias("test"),
            F.count_if(f"in_{index}").alias("copy_rows"),
            F.count_if(F.col(f"in_{index}") & ~F.col("in_0")).alias("failures"),
        )
        for index, name in enumerate(replicas, start=1)
    ]
    orphan_counts = presence.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
    return orphan_counts.select("*", check_result(F.col("failures") == 0))


def copy_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that differ in presence, zone or fare between the trips table and the billing feed."""
    table = read_table(spark, data_dir, "trips").selectExpr(
        "trip_id", "pu_zone_id", "fare_amount AS fare"
    )
    feed = get_current_state(read_changes(spark, data_dir)).select(
        "trip_id", "pu_zone_id", to_money("fare").alias("fare")
    )
    return diff_by_key(table, feed, ["trip_id"]).selectExpr(
        "trip_id",
        "CASE WHEN right IS NULL THEN 'only_table' WHEN left IS NULL THEN 'only_feed' ELSE 'changed' END AS difference",
        "left.pu_zone_id AS table_zone",
        "left.fare AS table_fare",
        "right.pu_zone_id AS feed_zone",
        "right.fare AS feed_fare",
    )


def cdc_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that are inconsistent with the trip's previous change, indicating a lost event.

    ``gap`` is ``missing_insert`` before an update or delete, ``missing_delete`` before an insert, or
    ``missing_update`` if the before image does not match the previous change's after image.
    """
    changes = read_changes(spark, data_dir).drop("committed_at")
    sequences = Sequences(changes, ["trip_id"], ["lsn"])
    after_state = F.expr("struct(lsn, IF(op = 'd', NULL, after_row) AS row)")
    with_previous = sequences.scan(
        sequences.prepare(changes.distinct()).withColumn("left", after_state),
        earlier=previous_non_null("left"),
    )
    gap_expr = """
        CASE WHEN earlier.row IS NULL THEN IF(op IN ('u', 'd'), 'missing_insert', NULL)
             WHEN op = 'c' THEN 'missing_delete'
             WHEN before_row != earlier.row THEN 'missing_update' END AS gap"""
    return with_previous.selectExpr(
        "trip_id", "lsn", "op", "earlier.lsn AS previous_lsn", gap_expr
    ).where("gap IS NOT NULL")


def replica_freshness(
    spark: SparkSession, data_dir: str, paused_at: datetime = defaults.AUDIT_TIMESTAMP
) -> DataFrame:
    """Report replication lag in rows, changes and seconds for a replica paused at ``paused_at``."""
    is_applied = F.col("committed_at") < moment(paused_at)
    changes = (
        read_changes(spark, data_dir)
        .select("trip_id", "lsn", "op", "committed_at")
        .distinct()
    )
    trips = changes.groupBy("trip_id").agg(
        is_live().alias("on_primary"),
        is_live(is_applied).alias("on_replica"),
        F.count_if(~is_applied).alias("missed"),
        F.max(F.when(is_applied, F.col("committed_at"))).alias("last_applied"),
        F.max("committed_at").alias("last_committed"),
    )
    return trips.agg(
        F.count_if("on_primary").alias("primary_rows"),
        F.count_if("on_replica").alias("replica_rows"),
        (F.count_if("on_primary") - F.count_if("on_replica")).alias("rows_behind"),
        total("missed").alias("changes_behind"),
        F.max("last_applied").alias("last_applied_at"),
        F.expr("(max(last_committed) - max(last_applied)) div INTERVAL 1 SECOND").alias(
            "lag_seconds"
        ),
    )
