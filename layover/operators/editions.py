"""Select the latest edition of each reissued bus workbook."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.cleaning import to_reports
from layover.sources.services import BUS
from layover.storage.scratch import store


class Reissue(NamedTuple):
    """The reissued ``files`` and the raw ``rows`` of each file's latest edition."""

    files: DataFrame
    rows: DataFrame

    @property
    def reports(self) -> DataFrame:
        """The validated and cleaned rows. A file may have no valid rows."""
        return to_reports({BUS: self.rows})


def select_latest_editions(reissued_rows: DataFrame) -> Reissue:
    """Keep the rows with the latest ``published_at`` for each bus file.

    Selection runs before route validation, so an edition with no valid rows still supersedes
    earlier ones. Using an aggregate and a semi join keeps a large file spread across many tasks.
    """
    latest_editions = reissued_rows.groupBy("source_file").agg(
        F.max("published_at").alias("published_at")
    )
    latest_editions = store(latest_editions, "editions")
    latest_rows = reissued_rows.join(
        latest_editions, ["source_file", "published_at"], "left_semi"
    )
    return Reissue(latest_editions.select("source_file"), latest_rows)
