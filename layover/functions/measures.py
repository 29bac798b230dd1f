"""Shared aggregate expressions with consistent column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_incidents() -> Column:
    """Count reports, including duplicates."""
    return F.count("*").alias("incidents")


def delay_minutes() -> Column:
    """Sum the non-null delays; null if there are none."""
    return F.sum("delay").alias("delay_minutes")


def sum_delay_minutes_or_zero() -> Column:
    """Sum the delays, treating nulls as 0."""
    return sum_or_zero("delay").alias("delay_minutes")


def delay_summary() -> list[Column]:
    """Return aggregates for the report count and the sum and mean of non-null delays."""
    return [count_incidents(), delay_minutes(), F.avg("delay").alias("avg_delay")]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column of partial totals, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def known_vehicle() -> Column:
    """Return the fleet number, or null if it is missing or 0 (the placeholder for unknown)."""
    return F.nullif(F.col("vehicle"), F.lit(0))
