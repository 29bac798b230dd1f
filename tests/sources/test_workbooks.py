"""Tests for workbook decoding. The corrupt downloads are synthetic."""

from datetime import date

import pytest

from layover.sources.tables import read_workbooks
from layover.sources.workbooks import decode_workbooks
from layover.sources.xlsx import sheet_rows
from tests.support.books import build_workbook, build_workbook_from_xml
from tests.support.results import collect_sorted_rows
from tests.support.rows import make_download_row


@pytest.fixture
def decode(spark, data):
    return lambda *downloads: decode_workbooks(
        read_workbooks(spark, data(workbooks=downloads))
    )


def test_reads_first_sheet_by_header_using_leftmost_duplicate_column():
    content = build_workbook(
        [["B", "A", "A"], [1.0, " x ", "ignored"]], [["A"], ["second tab"]]
    )
    assert list(sheet_rows(content, ["A", "B", "absent", "$C"])) == [
        (0, [" x ", None, None, "ignored"], [None, "1", None, None])
    ]


def test_parses_uncommon_cell_encodings():
    rows_xml = (
        '<row r="1"><c t="inlineStr"><is><t>A</t></is></c><c t="str"><v>B</v></c></row>'
        '<row><c t="s"><v>0</v></c><c><f>1+1</f><v>2.0E0</v></c></row>'
        '<row r="5"><c r="A5" t="e"><v>#N/A</v></c><c r="B5" t="s"><v>1</v></c></row>'
    )
    strings_xml = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    assert list(
        sheet_rows(
            build_workbook_from_xml(rows_xml, shared_strings=strings_xml), ["A", "B"]
        )
    ) == [
        (0, ["rich text", None], [None, "2"]),
        (3, [None, ""], [None, None]),
    ]


def test_sheet_larger_than_buffers_is_fully_decoded(decode):
    rows = [[f"É {index}", index] for index in range(25_000)]
    decoded_df = decode(
        make_download_row(1, build_workbook([["Location", "Vehicle"], *rows]))
    )
    assert collect_sorted_rows(decoded_df, "row_index", "place", "vehicle") == [
        (row[1], *row) for row in rows
    ]


def test_cells_are_typed_but_not_cleaned(decode):
    sheet = [
        ["Date", "Route", "Location", "Min Delay", "Vehicle"],
        [date(2022, 3, 7), 51.0, " elm  STN ", -4, 2**53 + 1],
        [44627.99, " 51 ", None, 7.9, None],
        ["3/7/2022", 5.7, 12, "12", 1e300],
        [1e12, None, None, None, None],
    ]
    columns = [
        "row_index",
        "report_date",
        "route",
        "place",
        "min_delay",
        "vehicle",
        "cause",
    ]
    assert collect_sorted_rows(
        decode(make_download_row(1, build_workbook(sheet))), *columns
    ) == [
        (0, date(2022, 3, 7), "51", " elm  STN ", -4, 2**53 + 1, None),
        (1, date(2022, 3, 7), " 51 ", None, 7, None, None),
        (2, None, "5.7", "12", None, None, None),
        (3, None, None, None, None, None, None),
    ]


def test_each_road_service_uses_its_own_route_column(decode):
    content = build_workbook([["Line", "Route"], [501, 7]])
    decoded_df = decode(
        make_download_row(1, content, "bus"), make_download_row(2, content, "streetcar")
    )
    assert collect_sorted_rows(decoded_df, "service_type", "route") == [
        ("bus", "7"),
        ("streetcar", "501"),
    ]


def test_unreadable_download_yields_only_an_error_record(decode):
    valid_workbook = build_workbook([["Route"], [7]])
    malformed_at_end = build_workbook_from_xml(
        "<row><c><v>1</v></c></row>" * 10_000 + "<row>"
    )
    contents = [
        valid_workbook,
        None,
        b"",
        valid_workbook[:-40],
        b"<html>Not found</html>",
        malformed_at_end,
        build_workbook([]),
    ]
    decoded_df = decode(*(make_download_row(*entry) for entry in enumerate(contents)))
    assert collect_sorted_rows(
        decoded_df.selectExpr("link_no", "row_index", "problem IS NOT NULL")
    ) == [
        (0, 0, False),
        *((link_no, None, True) for link_no in range(1, 6)),
    ]
