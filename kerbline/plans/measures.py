"""Aggregate metrics collected during a write, without an extra pass over the data."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation


class ObservedFrame:
    """A DataFrame with named aggregate metrics that are collected during the next action on ``rows``."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._plain = rows
        self._observation = Observation()
        self._columns = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = rows.observe(self._observation, *self._columns) if metrics else rows

    @cached_property
    def metrics(self) -> dict[str, object]:
        """The observed metrics by name. Blocks until an action on ``rows`` completes."""
        if not self._columns:
            return {}
        if self._observation._jo.getRow().length():
            return self._observation.get
        # Spark prunes the CollectMetrics node when its input is empty, so aggregate an empty DataFrame instead.
        return self._plain.limit(0).agg(*self._columns).first().asDict()
