"""Tests for CSV and JSON archive ingestion. The malformed lines are synthetic."""

from datetime import date

from layover.jobs.history import archive_quarantine, road_csv_ingest, subway_json_ingest
from layover.plans.quality.catalog import csv_header_drift
from tests.support.results import collect_sorted_rows
from tests.support.rows import make_archive_rows

HEADER = "Min Delay,Line,Route,Report Date,Location,Note"
CSV_LINES = make_archive_rows(
    "north-streetcar-2019.csv",
    HEADER,
    '12.0,501,x,6/5/2019,"ELM, BAY ""C""",',
    "n/a, 502 ,,31/31/2019,,",
    "  ",
    "3,501,7",
    '3,501,7,,"ELM,',
    HEADER,
    "3,5D,7,,,",
)
JSON_LINES = make_archive_rows(
    "north-subway-2019.jsonl",
    '{"Station": "ELM STATION", "Min Delay": "4", "Date": "2019/06/05", "Note": 1}',
    "",
    '{"Station": "ELM',
)


def test_invalid_dates_and_delays_do_not_reject_rows(spark, data):
    data_dir = data(road_csv_lines=CSV_LINES[::-1], subway_json_lines=JSON_LINES)
    columns = ["line_no", "service_type", "date", "place", "delay"]
    assert collect_sorted_rows(road_csv_ingest(spark, data_dir), *columns, "route") == [
        (2, "streetcar", date(2019, 6, 5), 'Elm, Bay "c"', 12, 501),
        (3, "streetcar", None, None, None, 502),
    ]
    assert collect_sorted_rows(subway_json_ingest(spark, data_dir), *columns) == [
        (1, "subway", date(2019, 6, 5), "Elm Station", 4)
    ]


def test_rejected_lines_are_quarantined_with_reason(spark, data):
    data_dir = data(road_csv_lines=CSV_LINES, subway_json_lines=JSON_LINES)
    assert collect_sorted_rows(
        archive_quarantine(spark, data_dir), "archive", "line_no", "reason"
    ) == [
        ("csv", 4, "blank"),
        ("csv", 5, "malformed"),
        ("csv", 6, "malformed"),
        ("csv", 7, "route"),
        ("csv", 8, "route"),
        ("json", 2, "blank"),
        ("json", 3, "malformed"),
    ]


def test_header_drift_reports_missing_renamed_and_extra_columns(spark, data):
    missing_columns = "Time,Day,Incident,Min Gap,Direction,Vehicle"
    assert collect_sorted_rows(
        csv_header_drift(spark, data(road_csv_lines=CSV_LINES))
    ) == [
        (
            "north-streetcar-2019.csv",
            missing_columns,
            "Line,Report Date",
            "Note",
            False,
            7,
        )
    ]
