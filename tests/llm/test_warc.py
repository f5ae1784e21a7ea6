"""WARC round-trip tests. All pages are synthetic, and archive corruption is intentional."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglens.llm import queries, queries_sql, warc
from loglens.llm.warc_format import CorruptArchiveError, encode_record, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support import assert_matches_sql

PAGE_SCHEMA = "page_id long, url string, html string"
GZIP_MEMBER = encode_record({"WARC-Type": "resource"}, b"some content")
HTML_SAMPLES = [
    *["é" * 500] * 3,
    *["x" * 999] * 2,
    *[generate_text(0, 200_000)] * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    *EDGE_CASE_TEXTS,
]


def make_corrupted_member(old, new):
    return gzip.compress(gzip.decompress(GZIP_MEMBER).replace(old, new))


@pytest.fixture
def pages(spark):
    urls = [
        None,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "https://example.org/é",
    ]
    rows = [(n, urls[n % 3], html) for n, html in enumerate(HTML_SAMPLES)]
    return spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)


@given(st.lists(st.binary()), st.integers(1, 200))
def test_records_round_trip_with_any_chunk_size(blocks, chunk_bytes):
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), "test", chunk_bytes))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(len(blocks))
    ]


@pytest.mark.parametrize(
    "member, message",
    [
        (GZIP_MEMBER[:-3], "cut short"),
        (GZIP_MEMBER[:-8] + bytes(8), "incorrect data check"),
        (b"plain text", "incorrect header check"),
        (make_corrupted_member(b"some", b"same"), "warc-block-digest does not match"),
        (
            make_corrupted_member(
                b"WARC-Type: resource", b"WARC-Payload-Digest: md5:" + b"0" * 32
            ),
            "payload-digest",
        ),
        (make_corrupted_member(b"Length: 12", b"Length: 11"), "does not end where"),
        (make_corrupted_member(b"Length: 12", b"Length: 99"), "ends inside its record"),
        (make_corrupted_member(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (gzip.compress(gzip.decompress(GZIP_MEMBER) * 2), "goes on after its record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_error_includes_byte_offset(member, message):
    with pytest.raises(
        CorruptArchiveError,
        match=f"test, record at byte {len(GZIP_MEMBER)}: .*{message}",
    ):
        list(read_records(io.BytesIO(GZIP_MEMBER + member), "test"))


def test_pages_round_trip_after_resolving_revisits(spark, pages, tmp_path):
    archive_dir = tmp_path / "crawl 100%"
    warc.write_archives(
        pages,
        str(archive_dir),
        captured_at=datetime(2025, 3, 7, tzinfo=UTC),
        archive_bytes=2000,
    )
    archives = list(archive_dir.glob("*.warc.gz"))
    assert len(archives) > 2
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archives
    )
    (archive_dir / "left-by-a-lost-task.warc.gz").write_bytes(
        archives[0].read_bytes()[:50]
    )

    rows = collect_sorted(
        warc.resolve_revisits(warc.read_archives(spark, str(archive_dir))), "page_id"
    )
    assert [row.payload for row in rows] == [
        (html or "").encode() for html in HTML_SAMPLES
    ]
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {
        0: 2,
        1: 2,
        5: 6,
    }
    assert [row.url for row in rows[:2]] == [
        None,
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    ]
    assert {row.date for row in rows} == {"2025-03-07T00:00:00Z"}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(archive_dir))


def test_reads_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nServer: old\n\nbody"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'body').hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a+b.warc.gz").write_bytes(
        GZIP_MEMBER + gzip.compress(header.encode() + block + b"\r\n\r\n")
    )
    rows = collect_sorted(warc.read_archives(spark, str(tmp_path)), "offset")
    assert [(r.record_type, r.payload) for r in rows] == [
        ("resource", b"some content"),
        ("response", b"body"),
    ]


def test_round_trip_query_matches_reference_sql(spark, pages, data_dir, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    for input_dir in (data_dir, str(tmp_path)):
        assert_matches_sql(
            queries.warc_round_trip(spark, input_dir),
            queries_sql.WARC_ROUND_TRIP_SQL,
            input_dir,
        )
