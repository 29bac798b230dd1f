"""Data lake layout: each service's raw rows partitioned by year, plus the code sheet."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.file_names import file_stem
from layover.sources.services import SERVICES, SUBWAY, Service
from layover.sources.tables import CODE_SHEET_SCHEMA, Feeds
from layover.sources.workbooks import SHEET_ROW_SCHEMA, as_feed
from layover.storage import files
from layover.storage.scratch import store
from layover.storage.table import Table

SERVICE_YEAR = ("service_type", "file_year")
_WORKBOOK_ROWS = "workbook_rows"
_INGESTS = "_ingests"

# Identifies a service partition that an ingest overwrites: (source type, file year).
PartitionKey = tuple[str, int | None]


class IncompleteLakeError(FileNotFoundError):
    """Raised when a service is not fully ingested, so reading it would silently omit rows."""


@dataclass(frozen=True)
class Lake:
    """Access to the data lake's tables, which are ingested from feeds or downloaded workbooks."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any ingest has written to this path."""
        folders = [_INGESTS, *(service.name for service in SERVICES), _WORKBOOK_ROWS]
        return any(
            files.exists(self.spark, f"{self.path}/{folder}") for folder in folders
        )

    @contextmanager
    def ingesting(
        self, partitions: Mapping[Service, set[PartitionKey]]
    ) -> Iterator[None]:
        """Mark the given partitions as incomplete until the block exits successfully.

        After a failure or interruption, they stay incomplete until a later ingest completes them.
        """
        for service, partition_keys in partitions.items():
            self._mark(service, (self.unfinished(service) or set()) | partition_keys)
        yield
        for service, partition_keys in partitions.items():
            self._mark(service, self.unfinished(service) - partition_keys)

    def unfinished(self, service: Service) -> set[PartitionKey] | None:
        """Return the service's incomplete partitions, or None if it was never ingested."""
        marker_dir = f"{self.path}/{_INGESTS}/{service.name}"
        if not (version := files.last_marker(self.spark, marker_dir)):
            return None
        return set(
            map(
                tuple,
                json.loads(files.read_marker(self.spark, f"{marker_dir}/{version}")),
            )
        )

    def feed(self, service: Service) -> Table:
        """Return a service's feed table, partitioned by the year in the source workbook's name."""
        schema = f"{service.schema}, file_year int"
        return Table(self.spark, f"{self.path}/{service.name}", schema, ("file_year",))

    @property
    def code_sheet(self) -> Table:
        """The code sheet table, stored in the subway directory outside the year partitions."""
        return Table(
            self.spark, f"{self.path}/{SUBWAY.name}/code_sheet", CODE_SHEET_SCHEMA
        )

    @property
    def workbook_rows(self) -> Table:
        """Rows from downloaded workbooks, partitioned by service and year."""
        schema = f"{SHEET_ROW_SCHEMA}, published_at timestamp_ntz"
        return Table(self.spark, f"{self.path}/{_WORKBOOK_ROWS}", schema, SERVICE_YEAR)

    @property
    def unreadable_workbooks(self) -> Table:
        """Downloads that were unreadable in their year's latest ingest and need to be refetched."""
        schema = "link_no bigint, service_type string, file_year int, url string, problem string"
        return Table(
            self.spark, f"{self.path}/unreadable_workbooks", schema, SERVICE_YEAR
        )

    def read_feeds(self, services: Iterable[Service] = SERVICES) -> Feeds:
        """Read all years for each service, combining feeds and downloaded workbooks.

        If a workbook appears in both sources, only the feed's copy is kept. Raises
        ``IncompleteLakeError`` if a service was never ingested or has incomplete partitions.
        """
        return {service: self._read_feed(service) for service in services}

    def read_code_sheet(self) -> DataFrame:
        """Read the code sheet. Raise if missing, as an empty lookup would drop all subway rows."""
        if not self.code_sheet.exists():
            raise FileNotFoundError(
                f"{self.code_sheet.path} is missing; ingest the code sheet"
            )
        return self.code_sheet.read()

    def _read_feed(self, service: Service) -> DataFrame:
        unfinished = self.unfinished(service)
        if unfinished is None:
            raise IncompleteLakeError(
                f"{service.name} was never ingested into {self.path}"
            )
        if unfinished:
            labels = ", ".join(
                sorted(f"{source_type} {year}" for source_type, year in unfinished)
            )
            raise IncompleteLakeError(
                f"{service.name} is incomplete in {self.path}; redo {labels}"
            )

        feed = self.feed(service).read().drop("file_year")
        if not self.workbook_rows.exists():
            return feed
        downloaded = as_feed(self.workbook_rows.read(), service, F.col("published_at"))
        if not self.feed(service).exists():
            return downloaded
        stem = file_stem(F.col("source_file"))
        feed_stems = store(
            feed.select("source_file").distinct().select(stem.alias("taken")), "files"
        )
        return feed.unionByName(
            downloaded.join(feed_stems, stem == F.col("taken"), "left_anti")
        )

    def _mark(self, service: Service, unfinished: set[PartitionKey]) -> None:
        marker_dir = f"{self.path}/{_INGESTS}/{service.name}"
        version = files.last_marker(self.spark, marker_dir) + 1
        files.write_marker(
            self.spark, f"{marker_dir}/{version}", json.dumps(list(unfinished))
        )
