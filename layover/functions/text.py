"""Helpers for free-text columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or only spaces (not tabs); null for null input."""
    return F.trim(text) == ""


def map_literal_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small literal map; null if there is no exact match."""
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), text
    )


def optimizer_barrier(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined; use as a top-level projection column.

    The optimizer inlines an expression into each filter that uses it and pushes the copies down,
    even below an aggregate. It does not move generators.
    """
    return F.explode(F.array(expr))
