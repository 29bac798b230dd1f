"""Edge-case data for a small transit network. All values, valid or malformed, are synthetic.

Reports cluster around a few midnights, month ends and DST transitions, so ties, exact threshold
values and event chains that cross time boundaries are common. A third of each feed consists of
duplicates of one row.
"""

import json
import random
from datetime import datetime, timedelta

from layover.sources.services import BUS, SERVICES, STREETCAR, SUBWAY
from tests.support.books import build_feed_sheet, build_workbook
from tests.support.rows import (
    make_archive_rows,
    make_code_row,
    make_download_row,
    make_feed_row,
    make_workbook_name,
)

HOT_TIMESTAMPS = [
    "1970-01-01 00:00",
    "2021-12-30 00:00",
    "2022-01-01 00:00",
    "2022-01-27 00:00",
    "2022-02-03 00:00",
    "2022-03-13 02:30",
    "2022-11-06 01:30",
    "2023-01-01 00:00",
    "2023-02-01 00:00",
    "2023-10-01 00:00",
]
LONG_REMARK = "held at the lights, " * 20
PLACES = [
    *["ELM STATION"] * 6,
    *[
        "elm station",
        " ELM STATION",
        "ELM STATIO",
        "ELM STATI",
        "ELM STN",
        "ELM\tSTATION",
    ],
    *["OAK AND ASH"] * 4,
    *[
        "ASH & OAK",
        "oak/ash",
        "OAK  AND ASH",
        "OAK AND ASH AND ELM",
        "AND OAK",
        "OAK AND ",
    ],
    *[
        "ÉLM STATION",
        "ELM STATION 🚌",
        "ELM STATION ～",
        "ST. OAK-WEST (UP)",
        "OAK",
        "OAK,",
    ],
    *[LONG_REMARK, LONG_REMARK + "!", "x" + LONG_REMARK, "", "  ", None],
]
ROUTES = [
    *["47"] * 8,
    *["7", "8", "9", " 51 ", "51.0", "51", "5.7", "-3", "+5", "1e3", "0", "2147483647"],
    *[
        "2147483648",
        "1e999",
        "5D",
        "7F",
        "NaN",
        "inf",
        "1_000",
        "\t7",
        "7\n",
        "٧",
        "",
        None,
    ],
]
EDGE_CASE_TIMES = [
    "24:00",
    "7:5",
    "0:30:00 AM",
    "13:05:00 PM",
    "7:05 ",
    "7:05\n",
    "7:05:00",
    "",
    None,
]
MINUTE_VALUES = [
    *range(13),
    0,
    0,
    10,
    29,
    30,
    60,
    999,
    -4,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**40),
    None,
]
DIRECTIONS = ["N", "s", "EB", "w/b", " N", "n b", "B", "bw", "BB", "north", "", None]
CAUSES = ["AAA", "AAA", "BBB", "CCC", "DDD", "LOST", "aaa", "AAA ", "", None]
PUBLISH_TIMESTAMPS = [
    "2022-02-01 06:00",
    "2022-12-31 23:59",
    "2023-01-01 00:00",
    "2023-11-01 06:00",
]
HEADERS = [
    "Date,Route,Time,Day,Location,Incident,Min Delay,Min Gap,Direction,Vehicle",
    "Report Date,Line,Time,Day,Location,Incident,Min Delay,Min Gap,Bound,Vehicle",
    "Location,Line,Route,Min Delay,Report Date,Note,,Note",
    "Date, Route,Location",
]
DATE_STRINGS = [
    "12/31/2019",
    "2020/2/29",
    "1/2/2018",
    "2/29/2019",
    "2019-01-02",
    "1/2/19",
    "",
    None,
]
NUMBER_STRINGS = [
    "5",
    "12.0",
    " 7 ",
    "-2.9",
    "1e1",
    "n/a",
    "5D",
    "3000000000",
    "",
    None,
]


def generate_edge_case_tables(seed, rows=450):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "bus_feed": generate_edge_case_feed(rng, BUS, rows),
        "streetcar_feed": generate_edge_case_feed(rng, STREETCAR, rows),
        "subway_feed": generate_edge_case_feed(rng, SUBWAY, rows),
        "bus_reissue": _generate_reissue_rows(rng),
        "code_sheet": [
            make_code_row("SUB RMENU CODE", "Heading", "SRT RMENU CODE", "Heading"),
            make_code_row("AAA", "Doors", "BBB", "Signals"),
            make_code_row("BBB", "Signals"),
            make_code_row("CCC", None, "CCC", "Power"),
            make_code_row("", " ", "UNUSED", "Snow"),
            make_code_row(None, None, "LOST", "Beside an empty first list"),
        ],
        "workbooks": [_generate_download_row(rng, link_no) for link_no in range(1, 25)],
        "road_csv_lines": [
            row
            for index, header in enumerate(HEADERS)
            for row in _generate_csv_rows(
                rng, f"{['bus', 'streetcar'][index % 2]}-{index}.csv", header
            )
        ],
        "subway_json_lines": make_archive_rows(
            "subway.jsonl", *(_generate_json_line(rng) for _ in range(80))
        ),
    }


def generate_edge_case_feed(rng, service, rows):
    """Generate feed rows in random order, a third of which are duplicates of one row."""
    duplicate_row = make_feed_row(
        service, date="2023-01-01", time="0:00", route="47", delay=10, gap=25
    )
    feed_rows = [duplicate_row] * (rows // 3) + [
        _generate_feed_row(rng, service) for _ in range(rows - rows // 3)
    ]
    rng.shuffle(feed_rows)
    return feed_rows


def _generate_feed_row(rng, service, **overrides):
    offset_minutes = rng.randrange(-12, 13) * 10 + rng.choice([0, 0, 0, 1, -1])
    event_time = datetime.fromisoformat(rng.choice(HOT_TIMESTAMPS)) + timedelta(
        minutes=offset_minutes
    )
    time_strings = [
        f"{event_time:%H:%M}",
        f"{event_time.hour}:{event_time:%M}",
        f"{event_time:%I:%M:59 %p}".lstrip("0"),
    ]
    file_names = [
        make_workbook_name(year, service.name, area)
        for year in (2022, 2023)
        for area in "ab"
    ]
    values = dict(
        date=rng.choice(
            [f"{event_time:%Y-%m-%d}"] * 20 + [f"{event_time:%Y-%m-%d} 23:59", None]
        ),
        time=rng.choice(time_strings * 20 + EDGE_CASE_TIMES),
        day=rng.choice([f"{event_time:%A}"] * 6 + ["monday", "", None]),
        route=rng.choice(ROUTES),
        line=rng.choice(
            ["YU", "BD", "SRT", "SHP", "yu", "YU/BD", "Sheppard (SHP)", " ", None]
        ),
        place=rng.choice(PLACES),
        cause=rng.choice(CAUSES),
        delay=rng.choice(MINUTE_VALUES),
        gap=rng.choice(MINUTE_VALUES),
        direction=rng.choice(DIRECTIONS),
        vehicle=rng.choice([1001, 1001, 1002, -1, 0, 2**32 + 1001, None]),
        file=rng.choice([*file_names, "no year in this name.xlsx"]),
        published=rng.choice(PUBLISH_TIMESTAMPS),
    )
    return make_feed_row(service, **values | overrides)


def _generate_reissue_rows(rng):
    file_names = [
        make_workbook_name(2023, area="a"),
        make_workbook_name(2024),
        "no year in this name.xlsx",
    ]
    withdrawn_file = make_workbook_name(2022, area="b")
    return [
        *(
            _generate_feed_row(rng, BUS, file=rng.choice(file_names))
            for _ in range(120)
        ),
        _generate_feed_row(
            rng, BUS, file=withdrawn_file, route="7", published="2023-12-01"
        ),
        _generate_feed_row(
            rng, BUS, file=withdrawn_file, route="5D", published="2024-01-01"
        ),
    ]


def _generate_download_row(rng, link_no):
    service = rng.choice(SERVICES)
    content = build_workbook(
        build_feed_sheet(
            service, [_generate_feed_row(rng, service) for _ in range(link_no % 7)]
        )
    )
    return make_download_row(
        link_no,
        rng.choice([content] * 6 + [None, content[:100], b"<html>Not found</html>"]),
        service.name,
        year=rng.choice([2019, 2022, 2023, "latest"]),
        resource=rng.choice(["abc", "a2022b", "2023-2022", "x/resource/y", ""]),
        depot=rng.choice(["north", "south"]),
    )


def _generate_cell_text(rng, column_name):
    if "Date" in column_name:
        return rng.choice(DATE_STRINGS)
    if column_name in ("Route", "Line", "Min Delay", "Min Gap", "Vehicle"):
        return rng.choice(NUMBER_STRINGS)
    return rng.choice([*PLACES, 'BAY "C"', '"'])


def _generate_csv_rows(rng, file_name, header):
    def format_field(text):
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_line():
        text = ",".join(
            format_field(_generate_cell_text(rng, column_name) or "")
            for column_name in header.split(",")
        )
        malformed_lines = [text[:25], text + ",", text + '"', header, "", "  ", "\t"]
        return rng.choice([text] * 15 + malformed_lines)

    return make_archive_rows(file_name, header, *(generate_line() for _ in range(60)))


def _generate_json_line(rng):
    keys = rng.sample(
        [*(field.heading for field in SUBWAY.fields), "Note"], rng.randrange(12)
    )
    record = {key: _generate_cell_text(rng, key) for key in keys}
    if rng.random() < 0.5:
        record["Min Delay"] = rng.choice([4, 12.0, -3.5, 2**40])
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        "null",
        "7",
        "",
        " ",
    ]
    return rng.choice([text] * 15 + [f" {text} "] + malformed_lines)
