"""Skew-tolerant ordered window functions for keys that may be too large for a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module range-partitions each hot key into
slices on its order columns, evaluates the window within each slice, and combines the result with partial aggregates
from the key's other slices. There are only a few partial aggregates per shuffle partition, so they are broadcast.
If there are no hot keys, the plan is a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline.operators.skew import SAMPLES_PER_SPLIT, hash_in, planning_sample
from kerbline.sources.literals import literal_rows
from kerbline.storage.scratch import materialize

_last_value = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps so that it can be evaluated per slice.

    ``within`` evaluates the function over a window. ``summary`` computes one slice's partial aggregate, given its
    sort key. ``fold`` merges the partial aggregates of the preceding slices (or the following slices if
    ``looks_ahead`` is set), ordered farthest to nearest. ``combine`` merges the results of ``within`` and ``fold``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    fold: Callable[[str], Column] = _last_value
    combine: Callable[[Column, Column], Column] = F.coalesce
    looks_ahead: bool = False


def row_number() -> WindowFunction:
    """Compute the 1-based row number within each key."""
    return WindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda order: F.count("*"),
        fold=F.sum,
        combine=lambda local_number, offset: local_number
        + F.coalesce(offset, F.lit(0)),
    )


def previous_non_null(column: str) -> WindowFunction:
    """Compute the last non-null value before the current row. To include nulls, wrap the values in a struct."""
    return WindowFunction(
        within=lambda window: _last_value(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda order: F.max_by(
            column, F.when(F.col(column).isNotNull(), order)
        ),
    )


def next_non_null(column: str) -> WindowFunction:
    """Compute the first non-null value after the current row."""
    return WindowFunction(
        within=lambda window: F.expr(f"lead(`{column}`) IGNORE NULLS").over(window),
        summary=lambda order: F.min_by(
            column, F.when(F.col(column).isNotNull(), order)
        ),
        looks_ahead=True,
    )


def preceding_max(column: str) -> WindowFunction:
    """Compute the running maximum within each key, excluding the current row."""
    return WindowFunction(
        within=lambda window: F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda order: F.max(column),
        fold=F.max,
        combine=F.greatest,
    )


class Sequences:
    """Evaluates ordered window functions per key. Keys must be integers or strings; order columns must be integers.

    Slice boundaries are sampled from ``like``, any cheap DataFrame with a similar distribution of key and order values.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        sort_keys_df = like.select(*keys, *order)
        bounds_by_hash = self._find_cuts(sort_keys_df)
        json_bounds = [
            bound for key_bounds in bounds_by_hash.values() for bound in key_bounds
        ]
        self._hot_hashes = set(bounds_by_hash)
        self._cut_count = len(json_bounds)
        self._cuts_json = f"[{','.join(json_bounds)}]"
        self._cuts_type = ArrayType(sort_keys_df.schema)

    @property
    def is_sliced(self) -> bool:
        return self._cut_count > 0

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an expensive input if :meth:`scan` will read it twice.

        The checkpoint includes ``_slice``, so the key and order columns must not change before the scan. This keeps
        the boundary literals out of the scan's plan, where Spark would render them again on every adaptive replan.
        """
        return materialize(self._with_slices(rows)) if self.is_sliced else rows

    def _find_cuts(self, sort_keys_df: DataFrame) -> dict[int, list[str]]:
        """Map each hot key's hash to the JSON-encoded boundaries at which its slices start."""
        sample_df = planning_sample(sort_keys_df)
        if sample_df is None:
            return {}
        hot_keys_df = (
            sample_df.groupBy(F.xxhash64(*self.keys).alias("_hash"))
            .agg(
                F.sort_array(F.collect_list(F.struct(*sort_keys_df.columns))).alias(
                    "_places"
                )
            )
            .where(F.size("_places") >= 2 * SAMPLES_PER_SPLIT)
        )
        bounds = F.filter(
            "_places", lambda sort_key, index: (index + 1) % SAMPLES_PER_SPLIT == 0
        )
        return dict(
            hot_keys_df.select(
                "_hash", F.transform(bounds, lambda bound: F.to_json(bound))
            ).collect()
        )

    def _sorted_cuts(self, bounds_json: Column) -> Column:
        return F.sort_array(F.from_json(bounds_json, self._cuts_type))

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row for hot keys, or -1 for other keys.

        The binary search runs as a loop in a single expression. With one column per step, Spark would inline each
        step into the next when planning the join on ``_slice``, making planner memory grow exponentially.
        """
        if "_slice" in rows.columns:
            return rows
        sort_key = F.struct(*self.keys, *self.order)
        bounds = self._sorted_cuts(F.lit(self._cuts_json))
        strides = F.lit(
            [1 << bit for bit in reversed(range(self._cut_count.bit_length()))]
        )

        def advance_search(position: Column, stride: Column) -> Column:
            candidate = position + stride
            return F.when(
                F.get(bounds, candidate - 1) <= sort_key, candidate
            ).otherwise(position)

        slice_id = F.aggregate(strides, F.lit(0), advance_search)
        return rows.withColumn(
            "_slice",
            F.when(hash_in(self.keys, self._hot_hashes), slice_id).otherwise(-1),
        )

    def scan(
        self,
        rows: DataFrame,
        bearing: DataFrame | None = None,
        **outputs: WindowFunction,
    ) -> DataFrame:
        """Add a column for each window function.

        Optionally pass ``bearing``, the subset of ``rows`` that affects other rows' results, if it is cheaper to read.
        """
        if not self.is_sliced:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: function.within(window) for name, function in outputs.items()}
            )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        local_df = self._with_slices(rows).withColumns(
            {
                f"_within_{name}": function.within(window)
                for name, function in outputs.items()
            }
        )
        carry_df = self._inherited(rows if bearing is None else bearing, outputs)
        joined_df = local_df.join(
            F.broadcast(carry_df),
            F.struct(*self.keys, "_slice") == F.col("_heir"),
            "left",
        )
        output_cols = (
            function.combine(F.col(f"_within_{name}"), F.col(f"_across_{name}")).alias(
                name
            )
            for name, function in outputs.items()
        )
        return joined_df.select(*rows.columns, *output_cols).drop("_slice")

    def _inherited(
        self, rows: DataFrame, outputs: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """Compute the values carried into each slice from the key's other slices (at most two rows per boundary)."""
        partial_aggs_df = (
            self._with_slices(rows.where(hash_in(self.keys, self._hot_hashes)))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    function.summary(F.struct(*self.order)).alias(name)
                    for name, function in outputs.items()
                )
            )
        )
        slice_ids_df = (
            literal_rows(rows.sparkSession, [(self._cuts_json,)], "cuts string")
            .select(
                F.posexplode(self._sorted_cuts(F.col("cuts"))).alias("index", "cut")
            )
            .select(
                *(f"cut.{key}" for key in self.keys),
                F.expr("explode(array(index, index + 1)) AS _slice"),
            )
        )
        all_slices_df = (
            partial_aggs_df.unionByName(slice_ids_df, allowMissingColumns=True)
            .groupBy(*self.keys, "_slice")
            .agg(*(_last_value(name).alias(name) for name in outputs))
        )

        def fold_across_slices(name: str, function: WindowFunction) -> Column:
            slice_order = F.desc("_slice") if function.looks_ahead else F.asc("_slice")
            window = Window.partitionBy(*self.keys).orderBy(slice_order)
            return function.fold(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return all_slices_df.select(
            F.struct(*self.keys, "_slice").alias("_heir"),
            *(
                fold_across_slices(name, function).alias(f"_across_{name}")
                for name, function in outputs.items()
            ),
        )
