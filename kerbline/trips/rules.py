"""Eligibility rules for fare reports: a trip must have a valid total and a pickup in a known city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.skew import lookup_join

# Totals outside this inclusive range are refunds or meter faults.
VALID_FARE_RANGE = (0, 500)

# Placeholder borough values that the zone lookup uses for zones outside any city.
NON_CITY_BOROUGHS = ("Unknown", "N/A")


def is_valid_fare(amount_column: str = "total_amount") -> Column:
    """Return a predicate for amounts within ``VALID_FARE_RANGE``. It is false for NaN and null for null."""
    return F.col(amount_column).between(*VALID_FARE_RANGE)


def build_zone_city_lookup(zones: DataFrame, zone_column: str) -> DataFrame:
    """Build a lookup from zone ID (aliased as ``zone_column``) to ``city``, excluding zones outside any city."""
    city_zones = zones.where(~F.col("borough").isin(*NON_CITY_BOROUGHS))
    return city_zones.select(
        F.col("locationid").alias(zone_column), F.col("borough").alias("city")
    )


def with_city(
    df: DataFrame, zones: DataFrame, zone_column: str = "pu_zone_id"
) -> DataFrame:
    """Add the ``city`` of each row's zone, dropping rows whose zone is unknown or outside any city."""
    return lookup_join(df, build_zone_city_lookup(zones, zone_column), [zone_column])
