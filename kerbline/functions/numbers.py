"""Numeric helpers for money, finiteness checks and strict parsing. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions import ColumnOrName, as_column

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def to_money(amount: ColumnOrName) -> Column:
    """Cast to two decimal places, rounding half away from zero. Non-finite or overflowing values become null."""
    return as_column(amount).try_cast(MONEY)


def money_total(amount: ColumnOrName) -> Column:
    """Sum amounts or subtotals exactly, keeping the same decimal type across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total(count: ColumnOrName) -> Column:
    """Sum counts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a number is finite, or null for null. NaN gives false because Spark sorts it above infinity."""
    return F.abs(as_column(number)) < float("inf")


def parse_number(text: ColumnOrName) -> Column:
    """Strictly parse a decimal string as a double. A plain cast would also accept ``NaN``, ``inf`` and ``1d``."""
    return F.when(
        as_column(text).rlike(_DECIMAL_PATTERN), as_column(text).try_cast("double")
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse an integer of one to nine digits, with no sign or whitespace."""
    return F.when(
        as_column(text).rlike(_COUNT_PATTERN), as_column(text).try_cast("int")
    )
