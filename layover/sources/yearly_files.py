"""Read yearly sheets from the published workbooks or their Parquet, CSV or JSON exports.

Exports keep the sheets' headers, but their types were inferred separately for each year: a column
can be an integer in one year and a decimal or string in the next. No single schema reads them all,
so files are grouped by layout and each group is conformed to the feed schema separately.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layover.functions.clock import epoch_minute_to_timestamp, text_date
from layover.functions.numbers import parse_number
from layover.operators.combine import union_all
from layover.sources.services import ROAD_ALIASES, Service, SheetField
from layover.sources.tables import CODE_SHEET_COLUMNS
from layover.sources.workbooks import (
    as_feed,
    decode_code_sheet,
    decode_workbooks,
    require_readable,
)
from layover.storage.scratch import store

FileFormat = Literal["parquet", "csv", "json", "xlsx"]

# The pandas index column, which holds each row's position in its sheet.
INDEX_COLUMN = "__index_level_0__"
# pandas writes nanosecond timestamps, which Spark rejects unless configured to read them as longs.
NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
_NANOSECONDS_PER_MINUTE = 60 * 10**9
# Matches a line's last quote if it starts a field and is followed by text, so cannot close one.
_UNCLOSED_QUOTE_PATTERN = r'(^|,)"\s*[^",\s][^"]*$'

# Fail on malformed records; permissive parsing would fabricate or shift values.
_READER_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "unescapedQuoteHandling": "RAISE_ERROR",
    },
}


def read_yearly_files(
    spark: SparkSession,
    pattern: str | list[str],
    service: Service,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read the files or part-file directories matching glob patterns as the service's feed.

    A file's name becomes ``source_file`` and its modification time ``published_at``. Missing
    columns and values that cannot be cast become null; extra columns are dropped. Malformed
    records raise an error. Parquet files must also be accessible to pyarrow.
    """
    files_df = _find_files(spark, pattern)
    if not files_df.inputFiles():
        raise FileNotFoundError(f"no file matches {pattern}")
    if file_format == "xlsx":
        decoded_df = decode_workbooks(
            files_df.withColumn("service_type", F.lit(service.name))
        )
        return as_feed(require_readable(decoded_df), service, F.col("modificationTime"))
    layouts_df = (
        _detect_layouts(files_df, pattern, file_format)
        .groupBy("layout")
        .agg(F.collect_list("url"))
    )
    feed_dfs = [
        _read_files_with_layout(spark, *group, service, file_format)
        for group in layouts_df.collect()
    ]
    return union_all(feed_dfs or [spark.createDataFrame([], service.schema)])


def read_code_sheet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the code sheet from its ``.xlsx`` workbook or a Parquet export.

    Exported columns are named ``Unnamed: 0`` and so on.
    """
    if path.lower().endswith(".xlsx"):
        return decode_code_sheet(_find_files(spark, path))
    sheet_df = spark.read.parquet(path)
    columns = {
        name.lower().replace(": ", "_"): sheet_df[name] for name in sheet_df.columns
    }
    return sheet_df.select(
        [
            columns.get(name, F.lit(None)).cast("string").alias(name)
            for name in CODE_SHEET_COLUMNS
        ]
    )


def _find_files(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    files_df = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    return files_df.withColumnRenamed("path", "url")


def _detect_layouts(
    files_df: DataFrame, pattern: str | list[str], file_format: FileFormat
) -> DataFrame:
    """Read each file's layout from its Parquet footer or CSV header in a single pass.

    JSON fields are resolved by key, so all JSON files share one layout.
    """
    if file_format == "json":
        return files_df.select("url", F.lit("").alias("layout"))
    if file_format == "csv":
        return _csv_headers(
            files_df.sparkSession.read.text(pattern, recursiveFileLookup=True)
        )

    @F.arrow_udf("string")
    def read_footer_schema(urls: pa.Array) -> pa.Array:
        uris = (
            quote(url, safe="/:@").replace("s3a://", "s3://")
            for url in urls.to_pylist()
        )
        return pa.array(
            [", ".join(map(repr, pq.read_schema(uri))) for uri in uris], pa.string()
        )

    return files_df.select("url", read_footer_schema("url").alias("layout"))


def _csv_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as its ``layout``, failing if its last quote is unclosed.

    In the last column, Spark's reader would parse everything after such a quote as one value.
    """
    url = F.col("url")
    position = F.struct("block", "number")
    stripped_line = F.replace("value", F.lit('""'))
    last_quoted_line = F.max_by(
        stripped_line, F.when(stripped_line.contains('"'), position)
    )
    quote_error = F.raise_error(
        F.concat(url, F.lit(" has a quote that is never closed"))
    )
    header = F.when(
        last_quoted_line.rlike(_UNCLOSED_QUOTE_PATTERN), quote_error
    ).otherwise(F.min_by("value", position))
    numbered_df = lines_df.select(
        "value",
        _decode_uri(F.col("_metadata.file_path")).alias("url"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
    )
    return numbered_df.groupBy(url).agg(header.alias("layout"))


def _read_files_with_layout(
    spark: SparkSession,
    layout: str,
    paths: list[str],
    service: Service,
    file_format: FileFormat,
) -> DataFrame:
    reader = spark.read.format(file_format).options(**_READER_OPTIONS[file_format])
    if file_format == "json":
        names = [
            name
            for field in service.fields
            for name in _heading_aliases(field, service)
        ]
        json_fields = [
            StructField(name, StringType()) for name in [INDEX_COLUMN, *names]
        ]
        reader = reader.schema(StructType(json_fields))
    if "timestamp[ns" not in layout:
        return _conform_to_feed_schema(reader.load(paths), service, file_format)
    with _nanos_as_long(spark):
        return store(
            _conform_to_feed_schema(reader.load(paths), service, file_format), "sheets"
        )


@contextmanager
def _nanos_as_long(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(NANOSECONDS_SETTING)
    spark.conf.set(NANOSECONDS_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(NANOSECONDS_SETTING, previous_value)


def _conform_to_feed_schema(
    sheet_df: DataFrame, service: Service, file_format: FileFormat
) -> DataFrame:
    index_cols = (
        [_row_index(sheet_df, file_format).alias("row_index")]
        if service.route_column
        else []
    )
    file_name = F.col("_metadata.file_name")
    dir_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return sheet_df.select(
        *index_cols,
        *(
            _resolve_field(sheet_df, field, service).alias(field.column)
            for field in service.fields
        ),
        _decode_uri(
            F.when(file_name.startswith("part-"), dir_name).otherwise(file_name)
        ).alias("source_file"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("published_at"),
    )


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI, preserving plus signs, which form decoding would turn into spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _row_index(sheet_df: DataFrame, file_format: FileFormat) -> Column:
    """Return the row's position if the file provides it, falling back to a unique ID."""
    index_cols = (
        [F.col(INDEX_COLUMN).try_cast("bigint")]
        if INDEX_COLUMN in sheet_df.columns
        else []
    )
    if file_format == "parquet":
        return F.coalesce(*index_cols, "_metadata.row_index")
    return F.coalesce(*index_cols, F.monotonically_increasing_id())


def _resolve_field(sheet_df: DataFrame, field: SheetField, service: Service) -> Column:
    source_types = dict(sheet_df.dtypes)
    candidate_cols = [
        _cast_to_declared_type(sheet_df[name], source_types[name], field.type)
        for name in _heading_aliases(field, service)
        if name in source_types
    ]
    return F.coalesce(*candidate_cols, F.lit(None).cast(field.type))


def _cast_to_declared_type(
    value: Column, source_type: str, declared_type: str
) -> Column:
    if source_type == "string" and declared_type == "bigint":
        value = parse_number(value)
    elif source_type == "string" and declared_type == "timestamp_ntz":
        return F.coalesce(
            text_date(value).cast(declared_type), value.try_cast(declared_type)
        )
    elif source_type == "bigint" and declared_type == "timestamp_ntz":
        return epoch_minute_to_timestamp(value / _NANOSECONDS_PER_MINUTE)
    return value.try_cast(declared_type)


def _heading_aliases(field: SheetField, service: Service) -> list[str]:
    """Return a field's header, followed by any alias used for it in road files."""
    alias_pairs = ROAD_ALIASES.items() if service.route_column else ()
    aliases = [name for pair in alias_pairs if field.heading in pair for name in pair]
    return list(dict.fromkeys([field.heading, *aliases]))
