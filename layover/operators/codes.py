"""Parse the subway delay code lookup table and join it to reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.cleaning import filter_by_service
from layover.sources.services import ROAD_SERVICES, SUBWAY

# The code sheet has two lists side by side, each with a code and a description column.
# The first list's header is repeated among the data rows.
CODE_LIST_COLUMNS = (("unnamed_2", "unnamed_3"), ("unnamed_6", "unnamed_7"))
FIRST_LIST_HEADING = "SUB RMENU CODE"


def parse_code_list(code_sheet: DataFrame) -> DataFrame:
    """Unpivot both lists into ``Delay_Code`` and ``Code_Description`` in a single scan.

    Only rows with a code in the first list count as data, so a second-list code is dropped when
    the first-list code on its row is null. Duplicate codes are preserved.
    """
    entries = [
        F.struct(
            F.col(code).alias("Delay_Code"),
            F.col(description).alias("Code_Description"),
        )
        for code, description in CODE_LIST_COLUMNS
    ]
    first_code = F.col(CODE_LIST_COLUMNS[0][0])
    return (
        code_sheet.filter(first_code != FIRST_LIST_HEADING)
        .select(F.inline(F.array(*entries)))
        .filter("Delay_Code IS NOT NULL")
    )


def describe_codes(subway_reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner join subway reports to codes. Unmatched reports are dropped; duplicate codes fan out.

    The lookup is read directly from a file, so Spark knows its size. It uses a broadcast join
    below the broadcast threshold, and a shuffle join that splits skewed codes above it.
    """
    return subway_reports.join(codes, F.col("cause") == F.col("Delay_Code"))


def to_warehouse_rows(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Return warehouse rows: all road reports, plus subway reports once per matching code entry."""
    subway_reports = describe_codes(filter_by_service(reports, SUBWAY), codes)
    return filter_by_service(reports, *ROAD_SERVICES).unionByName(
        subway_reports.drop(*codes.columns)
    )
