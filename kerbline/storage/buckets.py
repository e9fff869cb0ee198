"""Tables partitioned by a hash bucket of their key, so that an update rewrites only the affected buckets."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.plans.sizes import MEGABYTE, input_bytes
from kerbline.storage import writes
from kerbline.storage.table import Table

BUCKET = "bucket"

_BUCKET_BYTES = 128 * MEGABYTE
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16


class BucketedTable:
    """A hash-bucketed table. Each full load derives the bucket count from its size and commits it with the data."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.table = Table.create(spark, path, f"{schema}, {BUCKET} int", [BUCKET])
        self.key = key

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table and recompute the bucket count."""
        num_buckets = min(
            _MOST_BUCKETS,
            max(_FEWEST_BUCKETS, math.ceil(input_bytes(rows) / _BUCKET_BYTES)),
        )
        writes.overwrite(
            self.table,
            rows.withColumn(BUCKET, self._bucket(num_buckets)),
            {"buckets": num_buckets},
        )

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets of the given keys with ``transform``, which may add rows only for those keys."""
        bucket = self._bucket(
            self.table.refresh().properties.get("buckets", _FEWEST_BUCKETS)
        )
        affected_buckets = {
            str(row[0]) for row in keys_df.select(bucket).distinct().collect()
        }
        writes.rewrite(
            self.table,
            lambda df: transform(df.drop(BUCKET)).withColumn(BUCKET, bucket),
            affected_buckets,
        )

    def _bucket(self, num_buckets: int) -> Column:
        key = F.col(self.key).cast(self.table.schema[self.key].dataType)
        return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
