"""Read and write pages as WARC archives, deduplicating payloads with revisit records.

Tasks stream archives through PyArrow filesystems, so every executor must be able to access the
directory that way: a mounted path, HDFS or an object store. A write is committed by its manifest,
a Parquet table listing the archives from the task attempts that Spark committed. Orphaned files
from failed attempts are not in the manifest and are never read.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loglens.llm.ragged import block_slices, byte_lengths
from loglens.llm.tables import stored, as_text
from loglens.llm.warc_format import (
    WarcRecord,
    encode_record,
    format_sha1_digest,
    parse_digest,
    read_records,
)
from loglens.schema import column
from loglens.sources import files

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
MANIFEST = "manifest"

_BATCH_BYTES = 1 << 23
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _record_id(seed: bytes) -> str:
    return f"<{uuid.UUID(bytes=seed[:16], version=5).urn}>"


def _uri(url: str | None) -> str | None:
    """Percent-encode the characters in a URL that would break a header line."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _encode_response_record(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["record_seed"]),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["record_seed"]),
            "WARC-Refers-To-Target-URI": _uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_record(fields, _HTTP_HEADER % page["size"] + page["payload"])


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
):
    blocks = (
        batch[rows]
        for batch in batches
        for rows in block_slices(byte_lengths(batch["payload"]))
    )
    pages = (page for block in blocks for page in block.to_pylist())
    records = (_encode_response_record(page, date) for page in pages)
    fs, path = _locate(folder)
    for first_record in records:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            f"{path}/{name}", None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _plan_revisit_records(
    pages: DataFrame, run_id: Column, min_revisit_bytes: int
) -> DataFrame:
    """Add the `original` that each duplicate page revisits, and empty the duplicate's payload."""
    pages = pages.withColumns(
        {"size": F.length("payload"), "digest": F.unhex(F.sha1("payload"))}
    )
    record_key = F.to_json(F.struct(run_id, "page_id", "url", "digest"))
    pages = pages.withColumn("record_seed", F.unhex(F.sha1(record_key)))
    canonical_page = F.max(F.struct("page_id", "url", "record_seed"))
    originals = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical_page.alias("original"), F.count("*").alias("n"))
        .where((F.col("n") > 1) & F.col("original.page_id").isNotNull())
        .drop("n")
    )
    original_id = F.col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    return pages.join(stored(originals).hint("merge"), "digest", "left").withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row to a new or empty folder, rolling over archives at `archive_bytes`.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: rows with the largest ID become response records
    and the rest become revisit records. Null IDs sort lowest.

    A null ID or URL omits the corresponding header field, and whitespace and control characters
    in URLs are percent-encoded. Other columns are ignored, and duplicate rows produce identical
    records. `captured_at` is the timestamp for all records and defaults to the current time.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder) or files.is_file(spark, folder):
        raise FileExistsError(
            f"Archives need a new or empty folder, and {folder} is neither"
        )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        as_text(html_column).cast("binary").alias("payload"),
    )
    files.make_folder(spark, folder)
    output_uri = files.qualify_path(spark, folder)
    write_fn = partial(
        _write_partition, folder=output_uri, date=date, archive_bytes=archive_bytes
    )
    records = _plan_revisit_records(pages, F.lit(uuid.uuid4().hex), min_revisit_bytes)
    manifest = records.mapInArrow(
        write_fn, "archive string, n_records long, n_bytes long"
    )
    manifest.write.parquet(files.join(folder, MANIFEST))


def _payload_columns(record: WarcRecord) -> dict:
    """Return a record's payload, size and digest. Revisits only have the values in their headers."""
    digest_header = record.fields.get("warc-payload-digest")
    digest = digest_header and parse_digest(digest_header)[1].hex()
    if record.fields.get("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(record.http_header)
        return {
            "payload_digest": digest,
            "payload_bytes": length_match and int(length_match[1]),
        }
    return {
        "payload_digest": digest or hashlib.sha1(record.payload).hexdigest(),
        "payload_bytes": len(record.payload),
        "payload": record.payload,
    }


def _record_to_row(record: WarcRecord, archive: str) -> dict:
    get_field = record.fields.get
    return {
        "archive": archive,
        "offset": record.offset,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": get_field("page-id") and int(get_field("page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "refers_to": get_field("refers-to-page-id")
        and int(get_field("refers-to-page-id")),
        **_payload_columns(record),
    }


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _locate(archive)
        rows, n_bytes = [], 0
        with fs.open_input_stream(path, None, buffer_size=1 << 20) as stream:
            for record in read_records(stream, archive):
                rows.append(_record_to_row(record, archive))
                n_bytes += len(record.payload) + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    manifest_path = files.join(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        prefix = F.lit(files.join(files.qualify_path(spark, folder), ""))
        return spark.read.parquet(manifest_path).select(
            F.concat(prefix, "archive").alias("path")
        )
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    listing = reader.load(folder, "binaryFile")
    return listing.select("path")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record from the archives in a folder's manifest, or else all `*.warc.gz`.

    Each archive is read sequentially by a single task. Framing and digests are verified, and any
    corruption fails the job with the archive name and record offset. Revisit records have a null
    `payload`, but carry the original's `payload_bytes` and hex-encoded `payload_digest`.
    """
    paths = _list_archive_paths(spark, folder)
    partitioned_paths = paths.repartition(max(1, paths.count()))
    return partitioned_paths.mapInArrow(
        _read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it references, or null if that is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payloads = non_revisits.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    referenced_payloads = payloads.join(
        records.select("refers_to_record").distinct(), "refers_to_record"
    )
    lookup_df = stored(referenced_payloads.dropDuplicates(["refers_to_record"]))
    revisits = records.where(is_revisit).drop("payload")
    return non_revisits.unionByName(
        revisits.join(lookup_df.hint("merge"), "refers_to_record", "left")
    )
