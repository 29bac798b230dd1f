"""From raw feeds to *reports*: checked, cleaned rows in one layout for all services.

A report has ``service_type``, ``date``, ``time_text``, ``day_name``, ``route`` (road),
``line`` (subway), ``place``, ``place_text`` (as typed), ``cause`` (incident or delay code),
``delay``, ``gap``, ``direction``, ``vehicle``, ``source_file``, ``published_at`` and
``row_index`` (road). Nothing here shuffles or removes repeats, and all of it works on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.clock import epoch_minute, is_valid_time
from layover.functions.labels import title_case
from layover.functions.numbers import is_numeric, narrow
from layover.operators.combine import union_all
from layover.sources.services import ROAD_SERVICES, ROLES, Service
from layover.sources.tables import Feeds

# A route number means something only within its service, and a road row's index within its file.
ROUTE_KEY = ["service_type", "route"]
ROAD_ROW_KEY = ["service_type", "source_file", "row_index"]

# The columns of a report that the stored tables keep.
REPORT_SCHEMA = (
    "service_type string, date date, time_text string, day_name string, route int, line string, "
    "place string, cause string, delay int, gap int, direction string, vehicle int, "
    "source_file string, published_at timestamp_ntz, row_index bigint"
)


def union_raw_feeds(feeds: Feeds) -> DataFrame:
    """All rows of the feeds with unchanged values, each sheet field under the name of its role."""
    return union_all(
        _standardize_columns(feed, service) for service, feed in feeds.items()
    )


def passes_route_check(route_text: str = "route_text") -> Column:
    """False for bus and streetcar rows whose route is not a number, true for all other rows."""
    on_road = F.col("service_type").isin([service.name for service in ROAD_SERVICES])
    return ~on_road | is_numeric(F.col(route_text))


def clean(raw: DataFrame) -> DataFrame:
    """Raw rows that passed the route check, as reports."""
    return raw.select(
        "service_type",
        F.col("report_date").cast("date").alias("date"),
        "time_text",
        "day_name",
        narrow(F.col("route_text").try_cast("double")).alias("route"),
        "line",
        title_case(F.col("place_text")).alias("place"),
        "place_text",
        "cause",
        narrow(F.col("min_delay")).alias("delay"),
        narrow(F.col("min_gap")).alias("gap"),
        "direction",
        narrow(F.col("vehicle")).alias("vehicle"),
        "source_file",
        "published_at",
        "row_index",
    )


def to_reports(feeds: Feeds) -> DataFrame:
    """The reports of the feeds: road rows with a numeric route and all subway rows, cleaned."""
    return clean(union_raw_feeds(feeds).filter(passes_route_check()))


def from_stored_reports(rows: DataFrame) -> DataFrame:
    """The rows of a table in ``REPORT_SCHEMA`` as reports, so that any analysis can run on them."""
    return rows.withColumn("place_text", F.col("place"))


def filter_by_service(reports: DataFrame, *services: Service) -> DataFrame:
    """The reports of some services. The other services' feeds or folders are then not read."""
    return reports.filter(
        F.col("service_type").isin([service.name for service in services])
    )


def with_minute(reports: DataFrame) -> DataFrame:
    """The reports that have a date and a valid time, with their ``minute`` on the minute axis."""
    date, time = F.col("date"), F.col("time_text")
    timed = reports.filter(date.isNotNull() & is_valid_time(time))
    return timed.withColumn("minute", epoch_minute(date, time))


def has_place() -> Column:
    """Whether a report names a place. Asking the typed text lets the scan answer."""
    return F.col("place_text").isNotNull()


def _standardize_columns(feed: DataFrame, service: Service) -> DataFrame:
    stored = {field.role: field.column for field in service.fields}
    if service.route_column:
        stored["row_index"] = "row_index"
    wanted = {**ROLES, "row_index": "bigint"}
    sources = {
        role: stored.get(role, f"CAST(NULL AS {kind})") for role, kind in wanted.items()
    }
    return feed.selectExpr(
        f"'{service.name}' AS service_type",
        *(f"{source} AS {role}" for role, source in sources.items()),
        "source_file",
        "published_at",
    )
