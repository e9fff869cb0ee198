"""Default time ranges and locations for jobs."""

from datetime import date, datetime

from kerbline.functions.time import Interval

MONTH = Interval.month(2024, 1)
WEEK = Interval.days(date(2024, 1, 8), 7)
MONDAY = Interval.days(date(2024, 1, 8))
RUSH_HOUR = Interval.hour(datetime(2024, 1, 15, 8))
BACKFILL_DAYS = Interval.days(date(2024, 1, 16), 3)
UNEVEN_RUN_INTERVALS = (
    Interval(MONTH.start, datetime(2024, 1, 15, 8, 45)),
    Interval(datetime(2024, 1, 15, 8, 30), datetime(2024, 1, 15, 9, 30)),
    Interval(datetime(2024, 1, 15, 9, 15, 30), MONTH.end),
    Interval(datetime(2024, 1, 15, 8, 30), datetime(2024, 1, 15, 9)),
)
PERIOD_CLOSE = datetime(2024, 1, 15)
CONSUMER_STOP = datetime(2024, 1, 15, 10)
AUDIT_TIMESTAMP = datetime(2024, 1, 20)

BUSY_ZONE = 132
ORIGIN = "LIS"
DESTINATION = "KTM"
MAX_LEGS = 6
