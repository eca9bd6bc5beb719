"""Write pages to WARC archives and read them back, tolerating corrupt records.

Reads and writes work on any file system that Spark supports. Writes use Spark's own file sink, so
a failed task leaves no partial archive. Reads hold one record in memory at a time.
"""

import hashlib
import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.llm import batches, warc_format
from tagtide.llm.columns import or_empty, record_key
from tagtide.llm.selection import filter_by_decisions
from tagtide.operators.joins import lookup
from tagtide.sources.filesystem import Location
from tagtide.workspace import scratch_scope, stage

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:invalid"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HTTP_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})(?![0-9])", re.IGNORECASE
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per row of `pages` to archives in the new directory `path`.

    The payload is the full `html` in UTF-8, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest `page_id` (nulls last) becomes
    the response record, and the rest, including duplicate rows, become revisit records without a
    payload. A null `url` is written as `about:invalid`; spaces and control characters in URLs are
    percent-encoded. All other columns are ignored, and empty input writes no records. Each record
    is a separate gzip member unless `gzip_level` is None.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # The text sink writes bytes unchanged but appends a separator, so use the common record suffix.
    suffix = warc_format.RECORD_END if gzip_level is None else warc_format.MEMBER_END

    def serialize_batches(input_batches: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(input_batches, "payload"):
            records = (_record(capture, date) for capture in batch.to_pylist())
            if gzip_level is not None:
                records = (
                    warc_format.compress_member(record, gzip_level)
                    for record in records
                )
            yield pa.record_batch(
                {"value": [record.removesuffix(suffix) for record in records]}
            )

    with scratch_scope(spark):
        lines = batches.map_batches(
            _prepare_captures(pages, min_revisit_bytes),
            serialize_batches,
            "value binary",
        )
        writer = lines.select(col("value").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            path, "none", suffix.decode()
        )
    extension = ".warc" if gzip_level is None else ".warc.gz"
    for name in Location(spark, path).children():
        if name.endswith(".txt"):
            stem = f"{path}/{name.removesuffix('.txt')}"
            Location(spark, f"{stem}.txt").rename_to(stem + extension)


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    streamed: bool | None = None,
) -> DataFrame:
    """Read the archives under `path` into one row per valid record or corrupt byte range.

    Every row has `archive`, `offset` and `length`; rows from the same gzip member share that
    member's values. Corrupt ranges are logged and name the failed check in `damage`; use
    `filter_valid_records` and `quarantine` to separate the two kinds of row. A revisit record has
    no `payload`, but carries the original's `payload_bytes` and `payload_digest`. Empty files and
    an empty directory produce no rows.

    Records or decompressed members larger than `max_record_bytes` are quarantined. With `streamed`,
    tasks read archives of any size through Arrow's file systems; this is the default whenever Arrow
    can open them. Otherwise Spark loads each archive in full, so it must fit in a task's memory and
    within 2 GiB. Both modes return the same rows.
    """

    def scan_archives(input_batches: batches.Batches) -> batches.Batches:
        for file in (file for batch in input_batches for file in batch.to_pylist()):
            with (
                _open(file["path"]) if streamed else io.BytesIO(file["content"])
            ) as archive:
                items = warc_format.recover_records(archive, max_record_bytes)
                for entries in _batch_entries(
                    _build_entry(file["path"], item) for item in items
                ):
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.format("binaryFile").load(path)
    if streamed is None:
        streamed = all(_can_open(file.path) for file in files.select("path").take(1))
    files = files.select("path") if streamed else files.select("path", "content")
    return batches.map_batches(
        files, scan_archives, from_arrow_schema(_ENTRY_ARROW_SCHEMA).toDDL()
    )


def filter_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of `read_archives`."""
    return entries.where("damage IS NULL").drop("damage")


def as_pages(entries: DataFrame) -> DataFrame:
    """Convert response records to `page_id`, `url` and `html`, decoding payloads as UTF-8.

    Records not written by this library get a hash of their archive, offset and URL as their ID.
    """
    return entries.where(col("record_type") == RESPONSE).select(
        coalesce("page_id", xxhash64("archive", "offset", "url")).alias("page_id"),
        "url",
        make_valid_utf8(col("payload").cast("string")).alias("html"),
    )


def quarantine(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_archives` skipped, with the reason for each."""
    return entries.where("damage IS NOT NULL").select(
        "archive", "offset", "length", "damage"
    )


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response and revisit rows, deduplicating by digest so revisits need no payload."""
    pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("record_key", record_key("page_id", "url", "payload"))
    index = stage(
        pages.select(
            *("page_id", "url", "record_key"),
            monotonically_increasing_id().alias("row"),
            octet_length("payload").alias("size"),
            unhex(sha1("payload")).alias("sha1"),
            # Archives store SHA-1, but it has known collisions, so deduplicate on SHA-256.
            unhex(sha2("payload", 256)).alias("sha256"),
        )
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_key", "row", "url")
    groups = index.where(col("size") >= min_revisit_bytes).groupBy("sha256")
    groups = groups.agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    original_columns = "page_id", "record_key", "row", "url"
    originals = groups.where("copies > 1").select(
        "sha256",
        *[col(f"first.{name}").alias(f"original_{name}") for name in original_columns],
    )
    duplicates = stage(lookup(index, stage(originals), ["sha256"]))
    duplicates = duplicates.withColumn("kept", col("row") == col("original_row"))
    responses = filter_by_decisions(pages, col("record_key"), duplicates)
    revisits = duplicates.where("NOT kept").drop("sha256", "kept", "original_row")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    is_revisit = payload is None
    size = capture["size"] if is_revisit else len(payload)
    digest = capture["sha1"] if is_revisit else hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(capture["record_key"], date, capture["row"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(capture["original_record_key"], date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(capture["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": capture["original_page_id"],
        }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return warc_format.serialize_record(
        fields, f"{header}\r\n\r\n".encode() + (payload or b"")
    )


def _record_id(key: bytes, date: str, revisit_row: int | None = None) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key.hex()} {date} {revisit_row}').urn}>"
    )


def _encode_target_uri(url: str | None) -> str:
    return (
        _NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def _open(path: str) -> BinaryIO:
    """Open a file from the path that Spark reports, which is an unescaped Hadoop URI."""
    fs, file_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return io.BufferedReader(fs.open_input_file(file_path), batches.SLICE_BYTES)


def _can_open(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "archives are loaded whole, because Arrow cannot open %s: %s", path, error
        )
        return False
    return True


def _build_entry(
    archive: str, item: warc_format.Record | warc_format.CorruptRange
) -> dict:
    location = {
        "archive": archive,
        "offset": item.start,
        "length": item.stop - item.start,
    }
    if isinstance(item, warc_format.CorruptRange):
        _log.warning("%s: bytes %d to %d quarantined: %s", archive, *item)
        return location | {"damage": item.reason}
    fields = item.fields
    url = fields.get("warc-target-uri")
    payload = item.payload
    size = len(item.payload)
    if fields["warc-type"] == REVISIT:
        length_match = _HTTP_LENGTH.search(item.http_head)
        payload = None
        size = int(length_match[1]) if length_match else None
    return location | {
        "record_type": fields["warc-type"],
        "page_id": _parse_long(fields.get("page-id", "")),
        "url": None if url == _NO_URL else url,
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": fields.get("warc-payload-digest"),
        "fields": fields,
        "payload": payload,
    }


def _parse_long(text: str) -> int | None:
    is_long = re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_long else None


def _batch_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches of a few megabytes, estimating each entry as its payload size plus 1 KiB."""
    batch, size = [], 0
    for entry in entries:
        batch.append(entry)
        size += 1024 + len(entry.get("payload") or b"")
        if size >= batches.SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
