import math

from hypothesis import given, settings
from hypothesis import strategies as st

from layover.functions.numbers import is_numeric, narrow, parse_number

NUMBERS = {
    "51": 51,
    " 51 ": 51,
    "-3": -3,
    "+5": 5,
    "5.7": 5.7,
    ".5": 0.5,
    "5.": 5,
    "1e3": 1000,
}
NOT_NUMBERS = [
    *[
        "52A",
        "5D",
        "7F",
        "600F",
        "1d",
        "1L",
        "NaN",
        "inf",
        "Infinity",
        "1_000",
        "1,000",
        "0x10",
    ],
    *["\t7", "7\n", "٧", "5 1", ".", "e3", "1e", "", " ", None],
]


def test_only_decimal_numbers_are_numeric(evaluate):
    assert evaluate(is_numeric, NUMBERS) == dict.fromkeys(NUMBERS, True)
    assert evaluate(is_numeric, NOT_NUMBERS) == dict.fromkeys(NOT_NUMBERS, False)


def test_non_numeric_text_parses_to_null(evaluate):
    expected = NUMBERS | dict.fromkeys(NOT_NUMBERS)
    assert evaluate(parse_number, expected) == expected


def test_narrow_returns_null_on_overflow(evaluate):
    expected = {
        2**31 - 1: 2**31 - 1,
        -(2**31): -(2**31),
        2**31: None,
        3_000_000_000: None,
    }
    assert evaluate(narrow, expected) == expected


def test_narrow_truncates_toward_zero(evaluate):
    expected = {
        5.7: 5,
        -5.7: -5,
        2147483647.9: 2**31 - 1,
        2147483648.0: None,
        math.inf: None,
    }
    assert evaluate(narrow, expected) == expected
    assert list(evaluate(narrow, [math.nan]).values()) == [None]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0123456789.eE+- DFdf", max_size=6), min_size=50, max_size=200))
def test_parse_number_matches_python_float(evaluate, texts):
    def float_or_none(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert evaluate(parse_number, texts) == {
        text: float_or_none(text) for text in texts
    }
