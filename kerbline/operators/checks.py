"""Data quality checks that either return result rows for reports or raise to fail the job."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.keyed import find_duplicate_keys

log = logging.getLogger(__name__)


class DataQualityError(AssertionError):
    """Raised when data violates a rule that a job relies on."""


def check_result(passed: Column) -> Column:
    """Return a ``result`` column of ``PASS`` or ``FAIL``. A null condition counts as a failure."""
    return F.when(passed, "PASS").otherwise("FAIL").alias("result")


def count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Run several checks in one pass. Each check is an expression giving the failure count for a row."""
    totals_df = df.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in checks.items()
        )
    )
    return totals_df.unpivot([], list(checks), "test", "failures").select(
        "*", check_result(F.col("failures") == 0)
    )


def require_empty(violations_df: DataFrame, rule: str) -> None:
    """Raise if any rows violate the rule, including a few examples in the error."""
    # count() runs one job over all partitions; fetching a first row would run several when there are no violations.
    if count := violations_df.count():
        raise DataQualityError(
            f"{rule}: broken {count} times, for example by {violations_df.take(3)}"
        )
    log.info("PASS: %s", rule)


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise if any key is duplicated."""
    require_empty(
        find_duplicate_keys(df, keys),
        f"{table_name} holds each ({', '.join(keys)}) once",
    )


def require_raises(
    action: Callable[[], object], expected_error: type[Exception], description: str
) -> None:
    """Raise unless ``action`` fails with ``expected_error``."""
    try:
        action()
    except expected_error:
        log.info("PASS: %s is refused", description)
    else:
        raise DataQualityError(f"{description} should have been refused")
