"""Running totals for keys of any size, computed hierarchically so that no task sorts all rows of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.frames import broadcast_or_salted_join
from kerbline.operators.skew import lookup_join
from kerbline.storage.scratch import Checkpoint, materialize

# Maximum number of rows from one cell that a task sorts. Affects partitioning only, not the result.
ROWS_PER_CELL_SETTING = "spark.kerbline.llm.rowsPerCell"
_DEFAULT_ROWS_PER_CELL = 250_000


class BucketedRows:
    """Rows with an ``amount``, grouped by ``key`` and by ``levels``: non-null bucket columns, coarsest to finest.

    A cell is a combination of key and finest bucket. ``totals`` holds the sum of ``amount`` per cell.
    """

    def __init__(self, rows: DataFrame, key: str, levels: Sequence[str]):
        self._rows, self._cell = rows, [key, *levels]
        self._most_rows = int(
            rows.sparkSession.conf.get(
                ROWS_PER_CELL_SETTING, str(_DEFAULT_ROWS_PER_CELL)
            )
        )
        aggregates = F.sum("amount").alias("amount"), (
            F.count("*") > self._most_rows
        ).alias("is_crowded")
        self._stored = Checkpoint(
            rows.groupBy(*self._cell).agg(*aggregates), crowded=F.count_if("is_crowded")
        )
        self.totals = self._stored.rows.drop("is_crowded")

    def with_total_before(
        self, order_by: Sequence[str], per_key: DataFrame | None = None
    ) -> DataFrame:
        """Add ``before``, the sum of ``amount`` over the key's preceding rows, and any columns from ``per_key``.

        Rows are ordered by bucket and then by the ``order_by`` columns, which must be non-null. Ties, such as duplicate
        rows, are ordered arbitrarily and may make up any fraction of the table.
        """
        totals = (
            self.totals
            if per_key is None
            else lookup_join(self.totals, per_key, self._cell[:1])
        )
        offsets = _cell_offsets(totals, self._cell)
        num_skewed = self._stored.metrics["crowded"]
        if not num_skewed:
            return _running_total_from_offsets(
                self._rows, offsets, self._cell, order_by
            )
        rows = self._rows.withColumn("cell", F.xxhash64(*self._cell))
        skewed_cells = self._stored.rows.where("is_crowded").select(
            F.xxhash64(*self._cell).alias("cell")
        )
        regular, skewed = (
            broadcast_or_salted_join(
                rows, skewed_cells, "cell", how, at_most=num_skewed
            ).drop("cell")
            for how in ("anti", "semi")
        )
        return _running_total_from_offsets(
            regular, offsets, self._cell, order_by
        ).unionByName(self._in_lots(skewed, offsets, order_by))

    def _in_lots(
        self, rows: DataFrame, offsets: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Compute running totals for skewed cells by splitting them into batches.

        Hashing cannot separate duplicate rows, so they are batched in input order and materialized to keep that
        assignment stable.
        """
        batched = materialize(
            rows.withColumn(
                "lot", F.expr(f"monotonically_increasing_id() div {self._most_rows}")
            )
        )
        batch_cols = [*self._cell, *order_by, "lot"]
        batch_totals = batched.groupBy(*batch_cols).agg(F.sum("amount").alias("amount"))
        batch_offsets = _running_total_from_offsets(
            batch_totals, offsets, self._cell, [*order_by, "lot"]
        )
        # Duplicate rows compress so well in Parquet that Spark would broadcast millions of them without the hint.
        return _running_total_from_offsets(
            batched, batch_offsets.hint("merge"), batch_cols, order_by
        ).drop("lot")


def _cell_offsets(totals: DataFrame, cell_cols: Sequence[str]) -> DataFrame:
    """Add each cell's starting offset as ``before``: the sum of the preceding cells with the same key."""
    *parent_cols, leaf_col = cell_cols
    if len(parent_cols) == 1:
        return _running_total_within_cell(totals, parent_cols, [leaf_col])
    parent_totals = totals.groupBy(*parent_cols).agg(F.sum("amount").alias("amount"))
    return _running_total_from_offsets(
        totals, _cell_offsets(parent_totals, parent_cols), parent_cols, [leaf_col]
    )


def _running_total_within_cell(
    rows: DataFrame, cell_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*cell_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("before", F.sum("amount").over(window) - F.col("amount"))


def _running_total_from_offsets(
    rows: DataFrame,
    offsets: DataFrame,
    cell_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute running totals starting from each cell's offset. Extra columns in ``offsets`` are passed through."""
    cell_starts = offsets.drop("amount").withColumnRenamed("before", "cell_start")
    joined = _running_total_within_cell(rows, cell_cols, order_by).join(
        cell_starts, list(cell_cols)
    )
    return joined.withColumn("before", F.col("before") + F.col("cell_start")).drop(
        "cell_start"
    )
