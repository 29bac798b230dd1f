"""Input row factories with typical defaults, and a writer for test data directories."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from layover.sources.services import BUS, STREETCAR, SUBWAY
from layover.sources.tables import (
    ARCHIVE_LINES_SCHEMA,
    CODE_SHEET_SCHEMA,
    WORKBOOKS_SCHEMA,
)

SCHEMAS = {
    "bus_feed": BUS.schema,
    "streetcar_feed": STREETCAR.schema,
    "subway_feed": SUBWAY.schema,
    "bus_reissue": BUS.schema,
    "code_sheet": CODE_SHEET_SCHEMA,
    "workbooks": WORKBOOKS_SCHEMA,
    "road_csv_lines": ARCHIVE_LINES_SCHEMA,
    "subway_json_lines": ARCHIVE_LINES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_feed_row(
    service,
    *,
    date="2022-03-07",
    time="08:00",
    day="Monday",
    route="7",
    line="YU",
    place="ELM STATION",
    cause="AAA",
    delay=5,
    gap=10,
    direction="N",
    vehicle=1001,
    file=None,
    published="2022-04-01",
):
    values_by_role = {
        "report_date": date and datetime.fromisoformat(date),
        "time_text": time,
        "day_name": day,
        "route_text": route,
        "line": line,
        "place_text": place,
        "cause": cause,
        "min_delay": delay,
        "min_gap": gap,
        "direction": direction,
        "vehicle": vehicle,
    }
    return {
        **{field.column: values_by_role[field.role] for field in service.fields},
        "source_file": file or make_workbook_name(2022, service.name),
        "published_at": datetime.fromisoformat(published),
    }


def make_bus_row(**values):
    return make_feed_row(BUS, **values)


def make_streetcar_row(**values):
    return make_feed_row(STREETCAR, **values)


def make_subway_row(**values):
    return make_feed_row(SUBWAY, **values)


def make_workbook_name(year, service="bus", area="north"):
    return f"{area}-{service}-delay-data-{year}.xlsx"


def make_code_row(code, description=None, second_code=None, second_description=None):
    return {
        "unnamed_0": "noise",
        "unnamed_2": code,
        "unnamed_3": description,
        "unnamed_6": second_code,
        "unnamed_7": second_description,
    }


def make_download_row(
    link_no, content=None, service="bus", year=2022, resource="abc", depot="north"
):
    file_name = make_workbook_name(year, service, depot)
    url = f"https://data.example/resource/{resource}/download/{file_name}"
    return dict(
        link_no=link_no, depot=depot, service_type=service, url=url, content=content
    )


def make_archive_rows(source_file, *lines):
    return [
        {"source_file": source_file, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table, with row indexes unique across its files.

    Other tables are created empty if they do not exist yet.
    """
    assert set(tables) <= set(SCHEMAS)
    for table_name, ddl in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        if part_index and table_name not in tables:
            continue
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        indexed_rows = enumerate(
            tables.get(table_name, []), start=part_index * 1_000_000
        )
        rows = [{"row_index": index, **row} for index, row in indexed_rows]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_index}.parquet"
        )
    return str(data_dir)
