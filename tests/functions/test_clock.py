from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from layover.functions import clock


@pytest.mark.parametrize("day", [datetime(2022, 3, 13), datetime(1969, 12, 31)])
def test_parses_every_minute_of_day_in_all_formats(evaluate, day):
    expected = {}
    for minute in range(clock.MINUTES_PER_DAY):
        timestamp = day + timedelta(minutes=minute)
        for text in (f"{timestamp:%H:%M}", f"{timestamp:%I:%M:59 %p}"):
            expected[text] = expected[text.removeprefix("0")] = timestamp

    def parse_timestamp(time_col):
        return clock.epoch_minute_to_timestamp(
            clock.epoch_minute(F.lit(day.date()), time_col)
        )

    assert evaluate(parse_timestamp, expected) == expected
    assert evaluate(clock.hour_of, expected) == {
        text: ts.hour for text, ts in expected.items()
    }


def test_malformed_times_are_invalid_and_have_null_hour(evaluate):
    times = [
        "24:10",
        "7:60",
        "7:5",
        "007:05",
        "7:05:00",
        "0:30:00 AM",
        "13:00:00 PM",
        "7:05 AM",
    ]
    times += ["7:05:00 am", "7:05:60 AM", " 7:05", "7:05\n", "", None]
    assert evaluate(clock.is_valid_time, times) == dict.fromkeys(times, False)
    assert evaluate(clock.hour_of, times) == dict.fromkeys(times)


def test_text_date_parses_only_valid_mdy_or_ymd_dates(evaluate):
    valid = dict.fromkeys(
        ["2/29/2020", "02/29/2020", "2020/2/29", "2020/02/29"], date(2020, 2, 29)
    )
    invalid = [
        "2/29/2021",
        "31/12/2020",
        "1/2/20",
        "2020-02-29",
        "1/1/0000",
        " 1/2/2020",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(clock.text_date, expected) == expected


def test_time_buckets_and_months_support_pre_epoch_values(evaluate):
    buckets = {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0, 60: 1}
    assert (
        evaluate(lambda minute: clock.time_bucket_index(minute, 60), buckets) == buckets
    )
    assert evaluate(clock.month_at, [-1, 0]) == {
        -1: date(1969, 12, 1),
        0: date(1970, 1, 1),
    }


def test_weekday_names_are_in_english(evaluate):
    expected = {date(2024, 1, 1): "Monday", date(2024, 1, 7): "Sunday", None: None}
    assert evaluate(clock.weekday_name, expected) == expected
