"""Write pages to a sharded WARC archive that is byte-for-byte reproducible.

Pages are range-partitioned and sorted by id into shards. A shard rolls over to a new file whenever
the next record would exceed the compressed size limit. Tasks write uniquely named files to a
staging directory and return their metadata. Only files from task attempts that Spark accepted are
then renamed and added to a manifest, and a commit marker pointing to that manifest is written
last. Readers rely on the marker, so they never see output from a lost executor or incomplete run.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layover.llm import corpus
from layover.llm.key_ranges import sample_range_bounds, find_range_index, sort_key
from layover.llm.warc_records import decode_records, encode_warcinfo, encode_record
from layover.llm.words import BLOCK_BYTES
from layover.storage import files
from layover.storage.scratch import new_scratch_path, store

FILE_BYTES = 10**9
# Pages have no fetch timestamp, and using the current time would make the output nondeterministic.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
COMMIT_MARKER = "_COMMITTED"
HEADER_BYTES = 500
ROW_BATCH_SIZE = 100

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_STAGED_MANIFEST_SCHEMA = MANIFEST_SCHEMA.append(pa.field("draft", pa.string()))


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    shards: int | None = None,
    max_file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    stores the payload, and the others, including duplicate rows, become revisit records. Null ids
    sort first, and ties are broken by hash. Null html becomes an empty payload, a missing URL
    becomes ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded.
    Each file starts with a ``warcinfo`` record, which the manifest does not count. A page that
    exceeds ``max_file_bytes`` gets its own file. Empty input produces an archive with no files.

    ``shards`` defaults to the session's shuffle partition count. ``archive_dir`` must be accessible
    to both Spark and pyarrow from every executor, and must not contain a committed archive.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{archive_dir}/{COMMIT_MARKER}"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    shards = shards or corpus.shuffle_partitions(spark)
    sharded = _shard_pages(pages, shards, min_revisit_bytes)
    staging = files.OwnedFolder(spark, archive_dir, "_staging")
    manifest = files.OwnedFolder(spark, archive_dir, "manifest")
    archive_uri = files.qualify_path(spark, archive_dir)
    staging_name = staging.name

    def stage_files(batches):
        file_system, root = fs.FileSystem.from_uri(archive_uri)
        file_members = _roll_files(_iter_members(batches, date), max_file_bytes, date)
        for name, members in groupby(file_members, itemgetter(0)):
            file_system.create_dir(f"{root}/{staging_name}")
            staged_path = f"{staging_name}/{name}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                f"{root}/{staged_path}", None, BLOCK_BYTES
            ) as stream:
                entry = _write_gzip_members(stream, members) | {
                    "file": name,
                    "draft": staged_path,
                }
            yield pa.RecordBatch.from_pylist([entry], _STAGED_MANIFEST_SCHEMA)

    def publish_files(batches):
        file_system, root = fs.FileSystem.from_uri(archive_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                staged_path = f"{root}/{entry['draft']}"
                final_path = f"{root}/{entry['file']}"
                # An earlier attempt of this task may have already renamed the staged file.
                if file_system.get_file_info(staged_path).is_file:
                    file_system.move(staged_path, final_path)
                if file_system.get_file_info(final_path).size != entry["n_bytes"]:
                    raise OSError(f"{final_path} is not the file that was written")
            yield batch.select(MANIFEST_SCHEMA.names)

    try:
        staged = store(
            sharded.mapInArrow(stage_files, from_arrow_schema(_STAGED_MANIFEST_SCHEMA)),
            "drafts",
        )
        staged.mapInArrow(
            publish_files, from_arrow_schema(MANIFEST_SCHEMA)
        ).write.parquet(manifest.path)
        files.write_marker(spark, f"{archive_dir}/{COMMIT_MARKER}", manifest.name)
    finally:
        staging.remove()
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the files of a committed archive with their sizes, checksums and page id ranges."""
    if not files.exists(spark, f"{archive_dir}/{COMMIT_MARKER}"):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    name = files.read_marker(spark, f"{archive_dir}/{COMMIT_MARKER}")
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{archive_dir}/{name}"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all page records, verifying their digests and the manifest's checksums and counts.

    Revisit records have an empty payload; ``refers_to_record`` points to the record that stores it.
    """
    archive_uri = files.qualify_path(spark, archive_dir)

    def read_partition(batches):
        file_system, root = fs.FileSystem.from_uri(archive_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(
                f"{root}/{entry['file']}", None
            ) as stream:
                yield from _read_file(stream, entry)

    entries = read_manifest(spark, archive_dir).repartition(
        corpus.shuffle_partitions(spark)
    )
    return entries.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and report how each page was stored."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(corpus.read_pages(spark, data_dir), archive_dir)
    records = read_archive(spark, archive_dir).withColumn(
        "size", F.length("payload").cast("long")
    )
    records = store(records.drop("payload", "file", "url"), "records")
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS holder", "page_id AS holder_page", "size AS payload_bytes"
    )
    return (
        records.withColumn("holder", F.coalesce("refers_to_record", "record_id"))
        .join(responses, "holder", "left")
        .select(
            "page_id",
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
                "refers_to"
            ),
        )
    )


def _shard_pages(pages: DataFrame, shards: int, min_revisit_bytes: int) -> DataFrame:
    """Range-partition pages into sorted shards.

    Each page with a duplicated payload is preceded by a reference row holding its ``original``.
    Originals are selected using only digests, so payloads are shuffled just once.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    keyed = (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload,
        )
        .withColumns({"content": F.sha2("payload", 256), "size": F.length("payload")})
        .withColumn("key", sort_key(F.col("page_id"), F.col("url"), F.col("content")))
    )
    metadata = store(keyed.select("key", "url", "content", "size"), "page-listing")
    originals = (
        metadata.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("key", "url")).alias("original"), F.count("*").alias("count")
        )
        .where("count > 1")
    )
    references = metadata.join(store(originals, "originals"), "content").select(
        "key", "original"
    )
    bounds = sample_range_bounds(
        metadata.withColumn("size", F.col("size") + HEADER_BYTES), shards
    )
    return (
        keyed.select("key", "page_id", "url", "payload")
        .unionByName(references, allowMissingColumns=True)
        .withColumn("shard", find_range_index(F.col("key"), bounds))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("key", F.isnotnull("payload"))
    )


def _iter_members(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[dict, bytes]]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), ROW_BATCH_SIZE)
        for row in batch.slice(start, ROW_BATCH_SIZE).to_pylist()
    )
    for key, group in groupby(rows, itemgetter("key")):
        original, copy_index = None, 0
        for row in group:
            if row["payload"] is None:
                original = row["original"]
                continue
            is_original = original is None or (original["key"], 0) == (key, copy_index)
            yield row, encode_record(
                row, copy_index, None if is_original else original, date
            )
            copy_index += 1


def _roll_files(
    members: Iterable[tuple[dict, bytes]], max_file_bytes: int, date: str
) -> Iterator[tuple]:
    """Yield (file name, page id, bytes), prepending ``warcinfo`` to each file's first page."""
    for shard, shard_members in groupby(members, lambda member: member[0]["shard"]):
        file_numbers, size = count(), 0
        for page, member in shard_members:
            if not size or size + len(member) > max_file_bytes:
                name = f"pages-{shard:06}-{next(file_numbers):06}.warc.gz"
                size = 0
                member = encode_warcinfo(name, page["key"], date) + member
            size += len(member)
            yield name, page["page_id"], member


def _write_gzip_members(stream, members: Iterable[tuple]) -> dict:
    checksum = hashlib.sha256()
    entry = {"n_records": 0}
    for _, page_id, member in members:
        stream.write(member)
        checksum.update(member)
        entry.setdefault("first_page_id", page_id)
        entry.update(n_records=entry["n_records"] + 1, last_page_id=page_id)
    return entry | {"n_bytes": stream.tell(), "sha256": checksum.hexdigest()}


class _ChecksumReader:
    """A stream wrapper that computes a running checksum of the bytes read."""

    def __init__(self, stream):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.checksum.update(content)
        return content


def _read_file(stream, entry: dict) -> Iterator[pa.RecordBatch]:
    reader = _ChecksumReader(stream)
    rows = []
    batch_bytes = 0
    n_records = 0
    for fields, payload in decode_records(gzip.GzipFile(fileobj=reader, mode="rb")):
        if fields["WARC-Type"] == "warcinfo":
            continue
        page_id = fields.get("WARC-Page-ID")
        rows.append(
            {
                "file": entry["file"],
                "page_id": page_id and int(page_id),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload_digest": fields["WARC-Payload-Digest"],
                "payload": payload,
            }
        )
        batch_bytes = batch_bytes + len(payload) + HEADER_BYTES
        n_records = n_records + 1
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} records, not {entry['n_records']}"
        )
    # Record digests exclude the WARC header, so only the file checksum detects a changed URL or id.
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} is not the file that the manifest lists")
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
