"""Time interval filters that use partition pruning and data skipping where the table layout allows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame

from kerbline.functions.time import Interval


def in_any_interval(time_col: str, *intervals: Interval) -> Column:
    """Return a predicate that is true when ``time_col`` falls in any of the intervals."""
    return reduce(or_, (interval.contains(time_col) for interval in intervals))


def filter_by_intervals(
    df: DataFrame, time_col: str, *intervals: Interval
) -> DataFrame:
    """Return the rows whose ``time_col`` falls in any of the intervals.

    Spark does not push ``timestamp_ntz`` filters down to Parquet statistics, so a large table should also store the
    timestamp's date as ``dt``, ideally as its partition column. Other dates are then skipped.
    """
    if "dt" in df.columns:
        df = df.where(
            reduce(or_, (interval.touches_date("dt") for interval in intervals))
        )
    return df.where(in_any_interval(time_col, *intervals))
