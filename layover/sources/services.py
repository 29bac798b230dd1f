"""The three transit services and their feed schemas."""

from dataclasses import dataclass
from typing import NamedTuple


class SheetField(NamedTuple):
    """One of the ten columns of a published sheet."""

    heading: str
    column: str
    type: str
    role: str


@dataclass(frozen=True)
class Service:
    """A transit service and its fields, in sheet column order.

    Each field has a ``heading`` in sheets and archives, a ``column`` in the stored feed, and a
    ``role``, which is its canonical column name when services are unioned into one table.
    """

    name: str
    fields: tuple[SheetField, ...]

    @property
    def route_column(self) -> str | None:
        """The feed column that must contain a numeric route, or None for the subway."""
        return next(
            (field.column for field in self.fields if field.role == "route_text"), None
        )

    @property
    def schema(self) -> str:
        """The feed's DDL schema: sheet and lineage columns, plus ``row_index`` for road feeds."""
        index_ddl = ["row_index bigint"] if self.route_column else []
        field_ddl = [f"{field.column} {field.type}" for field in self.fields]
        return ", ".join(
            [*index_ddl, *field_ddl, "source_file string", "published_at timestamp_ntz"]
        )


DATE = SheetField("Date", "report_date", "timestamp_ntz", "report_date")
TIME = SheetField("Time", "time_text", "string", "time_text")
DAY = SheetField("Day", "day_name", "string", "day_name")
ROUTE = SheetField("Route", "route_text", "string", "route_text")
STREETCAR_LINE = SheetField("Line", "line", "string", "route_text")
SUBWAY_LINE = SheetField("Line", "line", "string", "line")
LOCATION = SheetField("Location", "location_text", "string", "place_text")
STATION = SheetField("Station", "station", "string", "place_text")
INCIDENT = SheetField("Incident", "incident", "string", "cause")
CODE = SheetField("Code", "code", "string", "cause")
MIN_DELAY = SheetField("Min Delay", "min_delay", "bigint", "min_delay")
MIN_GAP = SheetField("Min Gap", "min_gap", "bigint", "min_gap")
DIRECTION = SheetField("Direction", "direction", "string", "direction")
BOUND = SheetField("Bound", "bound", "string", "direction")
VEHICLE = SheetField("Vehicle", "vehicle", "bigint", "vehicle")

BUS = Service(
    "bus",
    (
        DATE,
        ROUTE,
        TIME,
        DAY,
        LOCATION,
        INCIDENT,
        MIN_DELAY,
        MIN_GAP,
        DIRECTION,
        VEHICLE,
    ),
)
STREETCAR = Service(
    "streetcar",
    (
        DATE,
        STREETCAR_LINE,
        TIME,
        DAY,
        LOCATION,
        INCIDENT,
        MIN_DELAY,
        MIN_GAP,
        BOUND,
        VEHICLE,
    ),
)
SUBWAY = Service(
    "subway",
    (DATE, TIME, DAY, STATION, CODE, MIN_DELAY, MIN_GAP, BOUND, SUBWAY_LINE, VEHICLE),
)

ROAD_SERVICES = (BUS, STREETCAR)
SERVICES = (BUS, STREETCAR, SUBWAY)

# Maps each role to its data type. The column is null for services that lack the role.
ROLES = {field.role: field.type for service in SERVICES for field in service.fields}

# Maps alternative headings found in published road files to the canonical bus headings.
ROAD_ALIASES = {"Report Date": "Date", "Line": "Route", "Bound": "Direction"}
