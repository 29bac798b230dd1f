"""Decode downloaded workbooks into typed rows."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.clock import day_fraction_to_time
from layover.functions.file_names import file_year, file_name_from_url
from layover.sources import xlsx
from layover.sources.services import ROAD_SERVICES, SERVICES, Service
from layover.sources.tables import CODE_SHEET_COLUMNS
from layover.storage.parallel import repartition_if_small

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_ROW_SCHEMA = (
    "link_no bigint, row_index bigint, service_type string, file_year int, report_date date, "
    "time_text string, day_name string, route string, place string, cause string, "
    "min_delay bigint, min_gap bigint, direction string, vehicle bigint, source_file string"
)

# Excel serial dates count days from this epoch. The valid range covers years 1 to 9999.
EXCEL_EPOCH = "1899-12-30"
SERIAL_DATE_RANGE = (-693_593, 2_958_465)

_HEADINGS = list(
    dict.fromkeys(field.heading for service in SERVICES for field in service.fields)
)
# Maps roles to sheet row column names where the two differ.
_SHEET_ROW_NAMES = {"route_text": "route", "line": "route", "place_text": "place"}


def decode_workbooks(downloads: DataFrame, parse_time_cells: bool = True) -> DataFrame:
    """Decode each workbook's first sheet into typed, uncleaned rows, keeping download metadata.

    ``downloads`` must include ``service_type``, ``url`` and ``content``. An unreadable workbook
    yields a single row with the error in ``problem``, which is null for all other rows. Time cells
    are converted to clock times, or keep their raw numeric value if ``parse_time_cells`` is False.
    """
    time_text = _parse_text("time_text")
    if parse_time_cells:
        day_fraction = _find_cell(["numbers"], "time_text").try_cast("double")
        time_text = F.coalesce(day_fraction_to_time(day_fraction), time_text)
    source_file = file_name_from_url(F.col("url"))
    with_metadata = downloads.withColumns(
        {"source_file": source_file, "file_year": file_year(source_file)}
    )
    parsed_columns = {
        "report_date": _parse_date("report_date"),
        "time_text": time_text,
        "day_name": _parse_text("day_name"),
        "route": _parse_route(),
        "place": _parse_text("place_text"),
        "cause": _parse_text("cause"),
        "min_delay": _parse_integer("min_delay"),
        "min_gap": _parse_integer("min_gap"),
        "direction": _parse_text("direction"),
        "vehicle": _parse_integer("vehicle"),
    }
    return (
        _unpack_workbooks(with_metadata, _HEADINGS)
        .withColumns(parsed_columns)
        .drop("texts", "numbers")
    )


def decode_code_sheet(downloads: DataFrame) -> DataFrame:
    """Decode the first eight columns of the delay code workbook. Fails if it is unreadable."""
    cells = require_readable(
        _unpack_workbooks(downloads, [f"${letter}" for letter in "ABCDEFGH"])
    )
    select_exprs = [
        f"coalesce(texts[{i}], numbers[{i}])" for i in range(len(CODE_SHEET_COLUMNS))
    ]
    return cells.selectExpr(*select_exprs).toDF(*CODE_SHEET_COLUMNS)


def require_readable(decoded: DataFrame) -> DataFrame:
    """Fail the job on an unreadable workbook to avoid writing an incomplete year partition."""
    message = F.concat_ws(": ", "url", "problem")
    return decoded.filter(F.assert_true(F.col("problem").isNull(), message).isNull())


def as_feed(sheet_rows: DataFrame, service: Service, published_at: Column) -> DataFrame:
    """Filter sheet rows to one service and convert them to its feed schema."""
    return sheet_rows.filter(F.col("service_type") == service.name).select(
        *(["row_index"] if service.route_column else []),
        *(
            F.col(_SHEET_ROW_NAMES.get(field.role, field.role))
            .cast(field.type)
            .alias(field.column)
            for field in service.fields
        ),
        "source_file",
        published_at.cast("timestamp_ntz").alias("published_at"),
    )


def _unpack_workbooks(downloads: DataFrame, columns: Sequence[str]) -> DataFrame:
    schema = f"{downloads.drop('content').schema.toDDL()}, {xlsx.CELL_SCHEMA}"
    return repartition_if_small(downloads).mapInArrow(
        partial(xlsx.unpack_workbooks, columns=columns), schema
    )


def _find_cell(
    cell_types: Sequence[str], role: str, services: Iterable[Service] = SERVICES
) -> Column:
    """Return the first non-null cell of the given types under any service heading for ``role``."""
    fields = (
        field for service in services for field in service.fields if field.role == role
    )
    positions = sorted({_HEADINGS.index(field.heading) for field in fields})
    return F.coalesce(
        *(F.expr(f"{cell_type}[{i}]") for i in positions for cell_type in cell_types)
    )


def _parse_text(role: str, services: Iterable[Service] = SERVICES) -> Column:
    return _find_cell(["texts", "numbers"], role, services)


def _parse_route() -> Column:
    """Parse the route, reading each road service's value only from its own route heading."""
    route = _parse_text("route_text")
    for service in ROAD_SERVICES:
        service_route = _parse_text("route_text", [service])
        route = F.when(F.col("service_type") == service.name, service_route).otherwise(
            route
        )
    return route


def _parse_integer(role: str) -> Column:
    number = _find_cell(["numbers"], role)
    return F.coalesce(
        number.try_cast("bigint"), number.try_cast("double").try_cast("bigint")
    )


def _parse_date(role: str) -> Column:
    days = F.floor(_find_cell(["numbers"], role).try_cast("double"))
    return F.when(
        days.between(*SERIAL_DATE_RANGE),
        F.date_add(F.lit(EXCEL_EPOCH), days.try_cast("int")),
    )
