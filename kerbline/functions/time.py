"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

``date_trunc``, ``date_format`` and casts to ``timestamp`` use the session time zone and shift values
that fall in a daylight-saving gap. These helpers use epoch microseconds instead.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(_ONE_MICROSECOND) * duration_micros(duration)


def moment(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    if value.tzinfo is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - moment(_EPOCH), F.expr(_ONE_MICROSECOND)
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return moment(_EPOCH) + F.expr(_ONE_MICROSECOND) * as_column(micros)


def floor_micros(micros: Column, step: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(duration_micros(step)))


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other ``step``."""
    return from_micros(floor_micros(to_micros(timestamp), step))


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


@dataclass(frozen=True)
class Interval:
    """A time interval ``[start, end)``, half-open so that adjacent intervals never overlap."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"an interval must end after it starts, not {self}")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def hour(cls, start: datetime) -> "Interval":
        return cls(start, start + HOUR)

    @classmethod
    def days(cls, start_date: date, num_days: int = 1) -> "Interval":
        start = datetime.combine(start_date, time())
        return cls(start, start + num_days * DAY)

    @classmethod
    def month(cls, year: int, month: int) -> "Interval":
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Build a range predicate on the raw column. Wrapping the column in a function would prevent pushdown."""
        column = as_column(timestamp)
        return (column >= moment(self.start)) & (column < moment(self.end))

    def touches_date(self, date_col: ColumnOrName) -> Column:
        """Return whether the date overlaps the interval, for date partition pruning."""
        return as_column(date_col).between(
            self.start.date(), (self.end - timedelta.resolution).date()
        )

    def hours(self) -> list[datetime]:
        """Return the start of each hour in the interval, which must be aligned to hour boundaries."""
        if any((bound - _EPOCH) % HOUR for bound in (self.start, self.end)):
            raise ValueError(f"{self} does not begin and end on whole hours")
        return [
            self.start + offset * HOUR
            for offset in range((self.end - self.start) // HOUR)
        ]
