"""Parse and normalize manually entered place names."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators used for "and" between two streets, and the whitespace that occurs in names.
STREET_SEPARATOR_PATTERN = "[&/]"
WHITESPACE_PATTERN = r"[ \t\u00a0]+"
# Name qualifiers: text in parentheses, and the suffix after a comma or a standalone dash.
PARENTHESES_PATTERN = r"\(([^)]*)\)?"
SUFFIX_PATTERN = r"(?s)(?:,| - )(.*)"
# A suffix with more words than this is treated as a remark rather than a street.
MAX_STREET_WORDS = 4

# Word variants that are normalized in any position.
ABBREVIATIONS = {
    "stn": "station",
    "at": "and",
    "saint": "st",
    "hwy": "highway",
    "mt": "mount",
}
# Abbreviations expanded only after the first word of a street, where "St" does not mean Saint.
STREET_ABBREVIATIONS = {
    "st": "street",
    "av": "avenue",
    "ave": "avenue",
    "rd": "road",
    "dr": "drive",
    "blvd": "boulevard",
    "cres": "crescent",
    "pkwy": "parkway",
    "sq": "square",
    "n": "north",
    "s": "south",
    "e": "east",
    "w": "west",
}
CARDINAL_DIRECTION_PATTERN = r"\b(north|south|east|west)"

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def streets_of(location: Column) -> Column:
    """Split a location on ``and``, ``&`` and ``/`` into lowercase streets, sorted by code point."""
    streets = F.split(_normalize_separators(location), " and ")
    return F.sort_array(F.transform(streets, lambda street: F.trim(street)))


def parse_place_name(place: Column) -> Column:
    """Parse a place into base name (``head``), suffix (``tail``) and parenthetical (``brackets``).

    Each part is lowercased, stripped of accents, dots and apostrophes, and has its abbreviations
    and whitespace normalized. An empty base name falls back to the full text, so that unrelated
    places are not merged.
    """

    def parse_parts(text):
        without_parentheses = F.regexp_replace(text, PARENTHESES_PATTERN, " ")
        raw_parts = [
            F.regexp_replace(without_parentheses, SUFFIX_PATTERN, ""),
            F.regexp_extract(without_parentheses, SUFFIX_PATTERN, 1),
            F.regexp_extract(text, PARENTHESES_PATTERN, 1),
        ]
        return _bind_once(
            F.transform(F.array(*raw_parts), _normalize_name),
            lambda parts: build_struct(parts, text),
        )

    def build_struct(parts, text):
        base_name = F.when(parts[0] == "", text).otherwise(parts[0])
        return F.struct(
            base_name.alias("head"), parts[1].alias("tail"), parts[2].alias("brackets")
        )

    return _bind_once(F.trim(_normalize_separators(place)), parse_parts)


def is_intersection_or_station(name: Column) -> Column:
    """Check whether a normalized name is an intersection or station, needing no cross street."""
    return name.contains(" and ") | name.endswith(" station")


def suffix_may_be_remark(parts: Column) -> Column:
    """Check whether a name's suffix could be a remark, based only on the name's structure."""
    return is_intersection_or_station(parts["head"]) | (
        F.size(F.split(parts["tail"], " ")) > MAX_STREET_WORDS
    )


def build_intersection_name(base_name: Column, cross_street: Column) -> Column:
    """Append a cross street to a base name, unless the cross street is null or empty."""
    return F.concat_ws(" and ", base_name, F.when(cross_street != "", cross_street))


def plain_name(place: Column) -> Column:
    """Combine the output of ``parse_place_name`` into one normalized name.

    Use this when no other names are available to disambiguate the suffix.
    """

    def combine_parts(parts):
        return build_intersection_name(
            parts["head"], F.when(~suffix_may_be_remark(parts), parts["tail"])
        )

    return _bind_once(parse_place_name(place), combine_parts)


def place_key(name: Column) -> Column:
    """Sort the streets in a normalized name to build an order-independent key."""
    return F.array_join(F.sort_array(F.split(name, " and ")), " and ")


def _normalize_name(text: Column) -> Column:
    name = F.trim(
        F.regexp_replace(F.translate(text, _ACCENTED + ".'", _UNACCENTED), " +", " ")
    )
    for variant, canonical in ABBREVIATIONS.items():
        name = F.regexp_replace(name, rf"(?<![^ ]){variant}(?![^ ])", canonical)
    for variant, canonical in STREET_ABBREVIATIONS.items():
        name = F.regexp_replace(
            name, rf" {variant}(?<! and {variant})(?![^ ])", f" {canonical}"
        )
    return name


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once however often it is used."""
    return F.transform(F.array(expr), func)[0]


def _normalize_separators(location: Column) -> Column:
    normalized = F.regexp_replace(F.lower(location), STREET_SEPARATOR_PATTERN, " and ")
    return F.regexp_replace(normalized, WHITESPACE_PATTERN, " ")
