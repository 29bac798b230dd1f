"""Tests for parsing file names, CSV, JSON lines and place names. Malformed inputs are synthetic."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from layover.functions import csv_text, file_names, json_text, places


def test_file_year_uses_first_marker_followed_by_a_year(evaluate):
    expected = {
        "bus-delay-data-2022.xlsx": 2022,
        "2019-data-old-data-20231-data-2020": 2023,
        "bus-data-22.xlsx": None,
        "bus-DATA-2022.xlsx": None,
    }
    assert evaluate(file_names.file_year, expected) == expected


def test_resource_id_requires_both_delimiters(evaluate):
    expected = {
        "x/resource/a/resource/b/download/c/download/d": "a/resource/b",
        "x/resource//download/c": "",
        "x/download/a/resource/b": None,
    }
    assert evaluate(file_names.resource_id, expected) == expected


def test_csv_fields_must_be_unquoted_or_fully_quoted(evaluate):
    long_text = 'a,"' * 20_000
    expected = {
        "a,, b ,": ["a", None, " b ", None],
        '"a,b","say ""no""",""': ["a,b", 'say "no"', None],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        **dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a""']),
    }

    def parse_fields(line):
        return F.transform(csv_text.split_fields(line), csv_text.field_value)

    assert evaluate(parse_fields, expected) == expected


def test_json_line_must_be_exactly_one_object(evaluate):
    malformed = [
        '{"k":1',
        '{"k":1}}',
        '{"k":1}{"k":2}',
        '{"k":1},{"k":2}',
        '{"k":1} x',
        '{"k":1,}',
    ]
    unsupported = [
        '[{"k":1}]',
        "{'k':1}",
        '{"k":NaN}',
        '{"k":01}',
        "{k:1}",
        "null",
        "7",
        '"k"',
        "",
    ]
    expected = {
        '{"k": "a", "extra": [1]}': Row(k="a"),
        ' {"k": 12} ': Row(k="12"),
        "{}": Row(k=None),
        **dict.fromkeys(malformed + unsupported),
    }
    assert (
        evaluate(lambda line: json_text.parse_object(line, ["k"]), expected) == expected
    )


def test_extracts_streets_regardless_of_separator(evaluate):
    variants = ["OAK AND ASH", "ash&oak", " Oak / Ash ", "OAK AND\tASH"]
    expected = dict.fromkeys(variants, ["ash", "oak"]) | {"SANDY ROAD": ["sandy road"]}
    assert evaluate(places.streets_of, expected) == expected


def test_plain_name_normalises_formatting_and_strips_annotations(evaluate):
    variants = ["ST. ÉLM STN", " st elm  station (up)", 'St. Elm Station, Bay "C"']
    expected = dict.fromkeys(variants, "st elm station") | {"(SEE NOTE)": "(see note)"}
    assert evaluate(places.plain_name, expected) == expected
