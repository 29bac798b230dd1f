"""Parsers for the legacy text archives: road CSV files with schema drift, and subway JSON lines.

Both parsers return one row per data line: ``archive``, ``source_file``, ``line_no``,
``line_text``, ``service_type``, a string column per role, and a rejection ``reason`` that is null
for valid lines. Lines are parsed independently, so a large file can be split across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.clock import text_date
from layover.functions.csv_text import field_value, split_fields
from layover.functions.json_text import parse_object
from layover.functions.numbers import is_numeric, parse_number
from layover.functions.text import optimizer_barrier, is_blank, map_literal_values
from layover.operators.cleaning import clean
from layover.sources.services import BUS, ROAD_ALIASES, ROLES, STREETCAR, SUBWAY
from layover.storage.parallel import repartition_if_small
from layover.storage.scratch import store

ARCHIVES = CSV, JSON = "csv", "json"
QUARANTINE_SCHEMA = "archive string, source_file string, line_no bigint, reason string, line_text string"


def csv_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line as its header, returning ``header_no``, the raw ``names``,
    the normalized ``headings`` and the number of ``data_lines`` that follow."""
    headings = F.transform(
        "names", lambda name: F.coalesce(map_literal_values(name, ROAD_ALIASES), name)
    )
    return (
        lines.groupBy("source_file")
        .agg(
            F.min("line_no").alias("header_no"),
            F.split(F.min_by("line_text", "line_no"), ",").alias("names"),
            (F.count("*") - 1).alias("data_lines"),
        )
        .withColumn("headings", headings)
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line using its file's header, taking the leftmost of any duplicate columns.

    Repeated header rows are rejected like any other line without a numeric route. The service
    defaults to bus unless the file name contains "streetcar".
    """
    column_positions = csv_headers(lines).select(
        "source_file",
        "header_no",
        F.size("names").alias("width"),
        *(
            F.array_position("headings", field.heading).alias(field.role)
            for field in BUS.fields
        ),
    )
    fields = F.col("fields")
    values = {
        field.role: field_value(F.get(fields, F.col(field.role).cast("int") - 1))
        for field in BUS.fields
    }
    is_streetcar = F.lower("source_file").contains(STREETCAR.name)
    return _select_parsed_columns(
        repartition_if_small(lines)
        .join(store(column_positions, "csv-layouts"), "source_file")
        .filter("line_no > header_no")
        .withColumn("fields", optimizer_barrier(split_fields(F.col("line_text")))),
        archive=CSV,
        service_type=F.when(is_streetcar, STREETCAR.name).otherwise(BUS.name),
        fault=F.when(
            fields.isNull() | (F.size(fields) != F.col("width")), "malformed"
        ).when(~is_numeric(values["route_text"]), "route"),
        values=values,
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines keyed by subway headings. Missing keys are null; extra keys are ignored."""
    record = F.col("record")
    parsed = parse_object(
        F.col("line_text"), [field.heading for field in SUBWAY.fields]
    )
    return _select_parsed_columns(
        repartition_if_small(lines).withColumn("record", optimizer_barrier(parsed)),
        archive=JSON,
        service_type=F.lit(SUBWAY.name),
        fault=F.when(record.isNull(), "malformed"),
        values={field.role: record[field.heading] for field in SUBWAY.fields},
    )


def loaded_reports(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to cleaned reports, using the line number as ``row_index``.

    Unparseable dates and numbers become null and do not cause the line to be rejected.
    """
    numeric_columns = {
        role: parse_number(F.col(role))
        for role, dtype in ROLES.items()
        if dtype == "bigint"
    }
    return clean(
        parsed.filter("reason IS NULL").withColumns(
            {
                **numeric_columns,
                "report_date": text_date(F.col("report_date")),
                "published_at": F.lit(None).cast("timestamp_ntz"),
                "row_index": F.col("line_no"),
            }
        )
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection reason and original text."""
    return parsed.filter("reason IS NOT NULL").select(
        "archive", "source_file", "line_no", "reason", "line_text"
    )


def _select_parsed_columns(
    lines: DataFrame,
    archive: str,
    service_type: Column,
    fault: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    null_string = F.lit(None).cast("string")
    return lines.select(
        F.lit(archive).alias("archive"),
        "source_file",
        "line_no",
        "line_text",
        service_type.alias("service_type"),
        F.when(is_blank(F.col("line_text")), "blank").otherwise(fault).alias("reason"),
        *(values.get(role, null_string).alias(role) for role in ROLES),
    )
