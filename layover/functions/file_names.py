"""Extract metadata from the publisher's file names and download URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files are named "...-data-YEAR.xlsx" and linked as ".../resource/ID/download/FILE".
FILE_YEAR_PATTERN = r"-data-([0-9]{4})"
RESOURCE_ID_PATTERN = r"(?s)resource/(.*?)/download/"


def file_year(file_name: Column) -> Column:
    """Extract the year from a file name; null if there is none."""
    return F.get(F.regexp_extract_all(file_name, F.lit(FILE_YEAR_PATTERN)), 0).cast(
        "int"
    )


def file_stem(file_name: Column) -> Column:
    """Strip the file extension, leaving the stem shared by a workbook and its exports."""
    return F.regexp_replace(file_name, r"\.[A-Za-z]+\z", "")


def file_name_from_url(url: Column) -> Column:
    """Extract the file name from a URL."""
    return F.substring_index(url, "/", -1)


def resource_id(url: Column) -> Column:
    """Extract the publisher's resource id from a download URL; null if there is none."""
    return F.when(
        url.rlike(RESOURCE_ID_PATTERN), F.regexp_extract(url, RESOURCE_ID_PATTERN, 1)
    )
