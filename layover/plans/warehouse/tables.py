"""The five warehouse tables. Dashboards rely on their names, column order and types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.labels import REGION_SUFFIX, line_name, with_region
from layover.operators.cleaning import filter_by_service
from layover.operators.codes import describe_codes
from layover.operators.combine import union_service_tables
from layover.sources.services import BUS, ROAD_SERVICES, SERVICES, STREETCAR, SUBWAY

# Maps each warehouse table to the services it contains.
TABLE_SERVICES = {
    "bus_delays_table": (BUS,),
    "streetcar_delays_table": (STREETCAR,),
    "subway_delays_table": (SUBWAY,),
    "road_delays_table": ROAD_SERVICES,
    "all_delays_table": SERVICES,
}

# Column mappings for each service table (output column -> report column), in output order.
BUS_COLUMNS = {
    "Date": "date",
    "Bus_Route": "route",
    "Time": "time_text",
    "Day": "day_name",
    "Location": "place",
    "Incident": "cause",
    "Min Delay": "delay",
    "Min Gap": "gap",
    "Direction": "direction",
    "Bus_Number": "vehicle",
}
STREETCAR_COLUMNS = {
    "Date": "date",
    "Strcar_Route": "route",
    "Time": "time_text",
    "Day": "day_name",
    "Location": "place",
    "Incident": "cause",
    "Min Delay": "delay",
    "Min Gap": "gap",
    "Direction": "direction",
    "Strcar_Number": "vehicle",
}
SUBWAY_COLUMNS = {
    "Date": "date",
    "Time": "time_text",
    "Day": "day_name",
    "Station": "place",
    "Code": "cause",
    "Min Delay": "delay",
    "Min Gap": "gap",
    "Direction": "direction",
    "Line": "line",
    "Train_Num": "vehicle",
}


def bus_table(reports: DataFrame) -> DataFrame:
    """Select the bus reports in the warehouse schema."""
    return _select_output_columns(filter_by_service(reports, BUS), BUS_COLUMNS)


def streetcar_table(reports: DataFrame) -> DataFrame:
    """Select the streetcar reports in the warehouse schema."""
    return _select_output_columns(
        filter_by_service(reports, STREETCAR), STREETCAR_COLUMNS
    )


def subway_table(reports: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Select the subway reports in the warehouse schema, mapping line codes to names.

    If ``codes`` is given, ``Delay_Code`` and ``Code_Description`` replace ``Code``. The join drops
    reports with unmatched codes and duplicates reports that match multiple lookup entries.
    Without ``codes``, every report appears exactly once.
    """
    subway = filter_by_service(reports, SUBWAY).withColumn(
        "line", line_name(F.col("line"))
    )
    if codes is None:
        return _select_output_columns(subway, SUBWAY_COLUMNS)
    return _select_output_columns(
        describe_codes(subway, codes), SUBWAY_COLUMNS, *codes.columns
    ).drop("Code")


def road_table(
    bus: DataFrame, streetcar: DataFrame, suffix: str = REGION_SUFFIX
) -> DataFrame:
    """Union bus and streetcar on shared columns and add the region to locations for geocoding."""
    road = union_service_tables({BUS.name: bus, STREETCAR.name: streetcar})
    return road.withColumn("Location", with_region(F.col("Location"), suffix))


def network_table(bus: DataFrame, streetcar: DataFrame, subway: DataFrame) -> DataFrame:
    """Union the three service tables on their shared columns."""
    return union_service_tables(
        {BUS.name: bus, STREETCAR.name: streetcar, SUBWAY.name: subway}
    )


def service_tables(reports: DataFrame, codes: DataFrame | None) -> dict[str, DataFrame]:
    """Build the three per-service tables, keyed by table name."""
    return {
        "bus_delays_table": bus_table(reports),
        "streetcar_delays_table": streetcar_table(reports),
        "subway_delays_table": subway_table(reports, codes),
    }


def combined_tables(
    tables: Mapping[str, DataFrame], suffix: str = REGION_SUFFIX
) -> dict[str, DataFrame]:
    """Build the road and network tables from ``service_tables`` output, keyed by table name."""
    bus, streetcar, subway = (
        tables[f"{service.name}_delays_table"] for service in SERVICES
    )
    return {
        "road_delays_table": road_table(bus, streetcar, suffix),
        "all_delays_table": network_table(bus, streetcar, subway),
    }


def warehouse_tables(
    reports: DataFrame, codes: DataFrame | None, suffix: str = REGION_SUFFIX
) -> dict[str, DataFrame]:
    """Build all five tables, keyed by table name. None of them requires a shuffle."""
    tables = service_tables(reports, codes)
    return tables | combined_tables(tables, suffix)


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the code sheet's two side-by-side lists into one code-to-description lookup."""
    return datasets.load_delay_codes(spark, data_dir)


def bus_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bus table from cleaned bus rows with a numeric route."""
    return bus_table(datasets.reports(spark, data_dir, [BUS]))


def streetcar_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streetcar table from cleaned streetcar rows with a numeric route."""
    return streetcar_table(datasets.reports(spark, data_dir, [STREETCAR]))


def subway_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subway table from cleaned subway rows joined to their code descriptions."""
    codes = datasets.load_delay_codes(spark, data_dir)
    return subway_table(datasets.read_subway_rows(spark, data_dir), codes)


def subway_delays_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subway table without the code lookup join, so no rows are dropped or duplicated."""
    return subway_table(datasets.read_subway_rows(spark, data_dir), codes=None)


def road_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the road table from bus and streetcar rows, appending the region to each location."""
    return road_table(bus_delays(spark, data_dir), streetcar_delays(spark, data_dir))


def all_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network table with delay times, durations and directions for all three services."""
    return network_table(
        bus_delays(spark, data_dir),
        streetcar_delays(spark, data_dir),
        subway_delays(spark, data_dir),
    )


def preview_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the network table."""
    return preview(all_delays(spark, data_dir))


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the top ``num_rows`` rows, sorted descending on all columns for determinism."""
    return df.orderBy([F.desc_nulls_last(column) for column in df.columns]).limit(
        num_rows
    )


def _select_output_columns(
    reports: DataFrame, columns: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    select_exprs = [f"{source} AS `{name}`" for name, source in columns.items()]
    return reports.selectExpr(*select_exprs, *extra_columns)
