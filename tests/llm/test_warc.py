"""WARC archives round-trip and are deterministic across runs. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from layover.llm.warc import archived_pages, read_archive, write_archive
from layover.storage import files
from tests.llm.support import make_df, prose, collect_dicts, read_table_rows
from tests.support.results import in_order, collect_sorted_rows

COLUMNS = "page_id long, url string, html string"
TYPICAL_PAGES = [
    (id_, f"https://example.com/{id_}", f"<p>{prose(id_, 150)}</p>")
    for id_ in range(-5, 60)
]
EDGE_CASE_PAGES = [
    (100, "https://example.com/a b\r\nWARC-Type: x/é", "é\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (101, None, None),
    (102, "", ""),
    (103, "https://example.com/long", prose("long", 40_000)),
    (104, "https://example.com/twice", "twice"),
    (104, "https://example.com/twice", "twice"),
    (104, "https://example.com/tie", "another page with that id"),
    (None, "https://example.com/nameless", "twice"),
    *(
        (id_, "https://example.com/copy", TYPICAL_PAGES[0][2])
        for id_ in range(200, 240)
    ),
]


def compute_expected_records(pages):
    """Yield the expected records, storing each distinct payload under its largest page ID."""
    page_id_by_payload = {}
    for page_id, _, html in reversed(in_order(pages)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in page_id_by_payload else "response"
        yield page_id, len(payload), digest, record_type, page_id_by_payload.get(
            payload
        )
        page_id_by_payload.setdefault(payload, page_id)


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


@pytest.mark.parametrize(
    "pages", [TYPICAL_PAGES + EDGE_CASE_PAGES, []], ids=["odd", "empty"]
)
def test_archived_pages_returns_one_record_per_page(spark, tmp_path, pages):
    make_df(spark, pages, COLUMNS).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == in_order(
        compute_expected_records(pages)
    )


def test_archived_pages_matches_reference_on_small_dataset(spark, small_dir):
    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    assert collect_sorted_rows(archived_pages(spark, small_dir)) == in_order(
        compute_expected_records(pages)
    )


def test_files_are_sorted_rolled_over_deterministic_and_match_manifest(spark, tmp_path):
    first_dir = tmp_path / "one é"
    second_dir = tmp_path / "other"
    max_bytes = 5000
    pages_df = make_df(spark, TYPICAL_PAGES + EDGE_CASE_PAGES, COLUMNS)
    manifest = collect_dicts(
        write_archive(pages_df, str(first_dir), 3, max_bytes).orderBy("file")
    )
    write_archive(
        make_df(spark, (TYPICAL_PAGES + EDGE_CASE_PAGES)[::-1], COLUMNS).repartition(7),
        str(second_dir),
        3,
        max_bytes,
    )
    warc_files = read_warc_files(first_dir)
    assert warc_files == read_warc_files(second_dir) and len(warc_files) > 15
    assert not list(first_dir.glob("_staging*"))

    for entry, (name, content) in zip(manifest, warc_files.items(), strict=True):
        assert (entry["file"], entry["n_bytes"]) == (name, len(content))
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        warcinfo, *page_records = iter_gzip_members(content)
        assert warcinfo.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert f"WARC-Filename: {name}\r\n".encode() in warcinfo
        assert [record[:10] for record in page_records] == [b"WARC/1.1\r\n"] * entry[
            "n_records"
        ]
        assert len(content) <= max_bytes or entry["n_records"] == 1
    boundary_ids = [
        entry[column]
        for entry in manifest
        for column in ("first_page_id", "last_page_id")
    ]
    assert boundary_ids == [None, *sorted(boundary_ids[1:])]

    rows = collect_dicts(read_archive(spark, str(first_dir)))
    payloads = {row["record_id"]: row["payload"] for row in rows}
    restored = [
        (r["page_id"], payloads[r["refers_to_record"] or r["record_id"]]) for r in rows
    ]
    assert len(payloads) == len(rows)
    assert in_order(restored) == in_order(
        (id_, (h or "").encode()) for id_, _, h in TYPICAL_PAGES + EDGE_CASE_PAGES
    )
    urls = {row["page_id"]: row["url"] for row in rows}
    assert urls[100] == "https://example.com/a%20b%0D%0AWARC-Type:%20x/%C3%A9"
    assert urls[101] == urls[102] == "about:blank"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    write_archive(make_df(spark, pages, COLUMNS), str(tmp_path), min_revisit_bytes=3)
    record_types = collect_sorted_rows(
        read_archive(spark, str(tmp_path)), "page_id", "record_type"
    )
    assert record_types == [
        (1, "response"),
        (2, "response"),
        (3, "revisit"),
        (4, "response"),
    ]


def test_rejects_uncommitted_reads_overwrites_and_corrupt_payloads(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    pages_df = make_df(spark, TYPICAL_PAGES, COLUMNS)
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_marker", raise_interrupted)
        write_archive(pages_df, archive_dir, shards=4)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)

    write_archive(pages_df, archive_dir, shards=1)
    assert read_archive(spark, archive_dir).count() == len(TYPICAL_PAGES)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)

    # Deliberately corrupt the payloads.
    warc_path = min(tmp_path.glob("*.warc.gz"))
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"<p>", b"<q>"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, archive_dir).count()


def test_modified_header_fails_read_despite_valid_payload_digests(spark, tmp_path):
    write_archive(make_df(spark, TYPICAL_PAGES[:3], COLUMNS), str(tmp_path), shards=1)
    # Deliberately modify the URLs in the record headers.
    (warc_path,) = tmp_path.glob("*.warc.gz")
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b".com/", b".org/")
        )
    )
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).count()
