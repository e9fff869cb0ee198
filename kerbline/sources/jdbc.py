"""JDBC reads partitioned by time range. The database's JDBC driver JAR must be available on the cluster."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.time import HOUR, Interval


def slice_predicates(
    column: str, interval: Interval, step: timedelta = HOUR
) -> list[str]:
    """Build half-open range predicates that cover the interval without overlap, one per JDBC partition."""
    if not column.isidentifier():
        raise ValueError(f"{column!r} is not a plain column name")
    num_partitions = -((interval.start - interval.end) // step)
    bounds = [interval.start + index * step for index in range(num_partitions)] + [
        interval.end
    ]
    return [
        f"{column} >= TIMESTAMP '{start}' AND {column} < TIMESTAMP '{end}'"
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]


def read_interval(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    interval: Interval,
    max_connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the rows whose ``column`` falls in the interval, using at most ``max_connections`` concurrent connections."""
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    predicates = slice_predicates(column, interval)
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=options
    ).coalesce(max_connections)
