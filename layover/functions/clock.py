"""Time and date parsing, and the epoch minutes used to compare reports.

Reports carry local wall-clock times without a time zone. Time arithmetic uses whole minutes
since 1970-01-01 00:00, so no result depends on the session's time zone or on daylight saving.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# The two time formats in use: 24-hour ("7:05") and 12-hour ("7:05:00 AM").
VALID_TIME_PATTERN = (
    r"\A(?:(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
    r"|(?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M)\z"
)
# The two date formats in the text archives. Year 0 is rejected because it does not exist.
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
YEAR_MONTH_DAY_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def is_valid_time(time: Column) -> Column:
    """Check whether a time matches either supported format; never null."""
    return time.isNotNull() & time.rlike(VALID_TIME_PATTERN)


def hour_of(time: Column) -> Column:
    """Return the hour (0 to 23) of a time string, or null if it is invalid."""
    return F.when(is_valid_time(time), _parse_hour(time))


def day_fraction_to_time(day_fraction: Column) -> Column:
    """Format a spreadsheet day fraction in [0, 1) as ``HH:MM``; null if out of range.

    Stored fractions are imprecise, so round to the nearest second before truncating to minutes.
    """
    second = F.least(
        F.round(day_fraction * SECONDS_PER_DAY), F.lit(SECONDS_PER_DAY - 1)
    )
    minute = F.floor(second / 60)
    parts = F.floor(minute / MINUTES_PER_HOUR), minute % MINUTES_PER_HOUR
    return F.when(
        (day_fraction >= 0) & (day_fraction < 1), F.format_string("%02d:%02d", *parts)
    )


def epoch_minute(date: Column, valid_time: Column) -> Column:
    """Convert a date and time to epoch minutes. The time must satisfy ``is_valid_time``."""
    minute = F.substring(valid_time, F.instr(valid_time, ":") + 1, 2).try_cast("int")
    midnight = F.unix_date(date).cast("long") * MINUTES_PER_DAY
    return midnight + _parse_hour(valid_time) * MINUTES_PER_HOUR + minute


def time_bucket_index(minute: Column, bucket_minutes: int) -> Column:
    """Return the index of the ``bucket_minutes``-wide time bucket containing an epoch minute."""
    return F.floor(minute / bucket_minutes)


def epoch_minute_to_timestamp(minute: Column) -> Column:
    """Convert an epoch minute to a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + minute * F.expr(
        "INTERVAL 1 MINUTE"
    )


def truncate_to_month(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_at(minute: Column) -> Column:
    """Return the first day of the month containing an epoch minute."""
    return truncate_to_month(
        F.date_from_unix_date(time_bucket_index(minute, MINUTES_PER_DAY).cast("int"))
    )


def month_number(date_or_timestamp: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_or_timestamp) * 12 + F.month(date_or_timestamp)


def weekday_name(date: Column) -> Column:
    """Return the English weekday name of a date."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date))


def text_date(text: Column) -> Column:
    """Parse a month/day/year or year/month/day string as a date; null if invalid."""
    dashed_date = F.when(
        text.rlike(YEAR_MONTH_DAY_PATTERN), F.translate(text, "/", "-")
    ).when(
        text.rlike(MONTH_DAY_YEAR_PATTERN),
        F.regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2"),
    )
    return dashed_date.try_cast("date")


def _parse_hour(valid_time: Column) -> Column:
    raw_hour = F.substring_index(valid_time, ":", 1).try_cast("int")
    return (
        F.when(valid_time.endswith("AM"), raw_hour % 12)
        .when(valid_time.endswith("PM"), raw_hour % 12 + 12)
        .otherwise(raw_hour)
    )
