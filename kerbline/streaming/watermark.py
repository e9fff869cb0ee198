"""Expose a watermark to table readers, since Spark's own is internal to the query's checkpoint."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.time import moment
from kerbline.storage.table import Table

_WATERMARK_PROPERTY = "watermark"


class PublishedWatermark:
    """The maximum event time minus ``delay``, stored as a table property and committed with each batch."""

    def __init__(self, table: Table, delay: timedelta):
        self._table, self._delay = table, delay

    def value(self) -> datetime | None:
        """Return the last committed watermark, or None before the first event."""
        iso_timestamp = self._table.properties.get(_WATERMARK_PROPERTY)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def column(self) -> Column:
        value = self.value()
        return moment(value) if value else F.lit(None).cast("timestamp_ntz")

    def advance(self, max_event_ts: datetime | None) -> dict[str, str]:
        """Return the table property to commit for a batch's maximum event time. The watermark never decreases."""
        if max_event_ts is None:
            return {}
        return {
            _WATERMARK_PROPERTY: max(
                max_event_ts - self._delay, self.value() or datetime.min
            ).isoformat()
        }
