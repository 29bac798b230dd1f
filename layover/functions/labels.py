"""Display labels for places, lines, directions and delays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from layover.functions.text import map_literal_values

# Appended to road locations so that a map service geocodes them in the right city.
REGION_SUFFIX = ", Toronto"

# Subway line codes and their display names.
LINE_NAMES = {
    "YU": "Yonge-University (YU)",
    "BD": "Bloor-Danforth (BD)",
    "SRT": "Scarborough (SRT)",
    "SHP": "Sheppard (SHP)",
}

# Directions of travel and their documented spellings; B means both ways.
DIRECTION_ALIASES = {
    "N": ("N", "NB"),
    "S": ("S", "SB"),
    "E": ("E", "EB"),
    "W": ("W", "WB"),
    "B": ("B", "BW"),
}
_DIRECTION_BY_ALIAS = {
    alias: name for name, aliases in DIRECTION_ALIASES.items() for alias in aliases
}

UNKNOWN = "unknown"


def title_case(text: Column) -> Column:
    """Convert each space-separated word to title case, without trimming."""
    return F.initcap(text)


def with_region(place: Column, suffix: str = REGION_SUFFIX) -> Column:
    """Append the region suffix to a place name, preserving nulls."""
    return F.concat(place, F.lit(suffix))


def line_name(line: Column) -> Column:
    """Map an exact line code to its display name, leaving other values unchanged."""
    return F.coalesce(map_literal_values(line, LINE_NAMES), line)


def heading(direction: Column) -> Column:
    """Normalize a direction to N, S, E, W, B or ``unknown``, ignoring case, spaces and slashes."""
    normalized = F.upper(F.replace(F.replace(direction, F.lit(" ")), F.lit("/")))
    return F.coalesce(
        map_literal_values(normalized, _DIRECTION_BY_ALIAS), F.lit(UNKNOWN)
    )


def is_documented_direction(direction: Column) -> Column:
    """Check whether a direction is a documented alias, ignoring case; null for null input."""
    return F.upper(direction).isin(*_DIRECTION_BY_ALIAS)


def delay_band(delay: Column) -> Column:
    """Bucket a delay into the dashboard's duration ranges."""
    return (
        F.when(delay >= 30, "30+")
        .when(delay >= 10, "10-29")
        .when(delay >= 1, "1-9")
        .when(delay == 0, "0")
        .otherwise(UNKNOWN)
    )
