"""Test that the bus report history is point-in-time correct regardless of how it was updated."""

from datetime import datetime

import pytest

from layover.jobs.report_history import BusReportHistory, bus_report_history
from layover.sources.services import BUS
from layover.sources.tables import read_bus_reissue, read_feeds
from layover.storage.table import Table
from tests.support.results import list_parquet_files, collect_sorted_rows
from tests.support.rows import make_bus_row, make_workbook_name
from tests.support.stops import stopped_at


def month(month_no):
    return month_no and datetime(2022, month_no, 1)


def published(month_no, places, **overrides):
    return [
        make_bus_row(place=place, published=str(month(month_no)), **overrides)
        for place in places
    ]


RELEASES = [published(1, "AB"), published(2, "AC"), published(4, "Z")]
EDITIONS = [
    published(3, "BAA"),
    published(5, "CAB"),
    published(6, "X", route="5D"),
    published(7, "B"),
]
EXPECTED_SNAPSHOTS = {
    1: "AB",
    2: "AABC",
    3: "AAB",
    4: "AAB",
    5: "ABC",
    6: "",
    7: "B",
    8: "B",
}


def test_version_is_valid_until_copy_count_changes(spark, data):
    data_dir = data(bus_feed=sum(RELEASES, []), bus_reissue=sum(EDITIONS, []))
    expected = [
        ("A", 1, 2, 1, 0),
        ("A", 2, 5, 2, 0),
        ("A", 5, 6, 1, 4),
        ("B", 1, 6, 1, 1),
        ("B", 7, None, 1, 7),
        ("C", 2, 3, 1, 3),
        ("C", 5, 6, 1, 3),
    ]
    columns = ["place", "valid_from", "valid_to", "copies", "row_index"]
    assert collect_sorted_rows(bus_report_history(spark, data_dir), *columns) == [
        (place, month(start), month(end), *rest)
        for place, start, end, *rest in expected
    ]


def test_incremental_updates_are_restartable_and_idempotent(spark, data, tmp_path):
    history = BusReportHistory(spark, str(tmp_path / "history"))

    def apply_release(rows):
        history.add_releases(read_feeds(spark, data(bus_feed=rows))[BUS])

    def apply_reissue(rows):
        history.add_editions(read_bus_reissue(spark, data(bus_reissue=rows)))

    apply_release(RELEASES[0] + published(9, "Y", file=make_workbook_name(2021)))
    other_year_files = list_parquet_files(tmp_path / "history/file_year=2021")
    apply_release(sum(RELEASES, []))
    apply_reissue(EDITIONS[0])
    with stopped_at(Table, "replace_partitions"):
        apply_reissue(EDITIONS[1])
    apply_reissue(sum(EDITIONS, []))
    apply_release(published(8, "W"))
    files_before_replay = list_parquet_files(tmp_path)
    apply_reissue(EDITIONS[1])
    assert other_year_files < files_before_replay == list_parquet_files(tmp_path)

    assert history.versions().count() == 8
    for month_no, places in EXPECTED_SNAPSHOTS.items():
        assert collect_sorted_rows(
            history.as_of(str(month(month_no))), "location_text"
        ) == list(zip(places))
    with pytest.raises(ValueError, match="a later edition"):
        apply_reissue(published(4, "A"))
