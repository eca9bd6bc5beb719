"""Tests that WARC archives round-trip exactly and that recovery drops only corrupt records.

All corruption in these tests is injected deliberately.
"""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tagtide.llm import queries, warc, warc_format
from tagtide.llm.warc_format import CorruptRange, Record
from tests.llm.support import sort_rows, pages

MAX_RECORD_BYTES = 1 << 20


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_resource_record(payload: bytes, zipped: bool = False) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2020",
    }
    record = warc_format.serialize_record(fields, payload)
    return warc_format.compress_member(record, 6) if zipped else record


def salvage_records(content: bytes) -> list[Record | CorruptRange]:
    return list(warc_format.recover_records(io.BytesIO(content), MAX_RECORD_BYTES))


def salvage_payloads(content: bytes) -> list[bytes]:
    return [item.payload for item in salvage_records(content) if type(item) is Record]


@pytest.mark.parametrize("gzip_level", [1, None])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    nested_record = make_resource_record(b"inner").decode()
    large_payload = "é" * 9_000_000
    rows = [
        *[(5, "http://a/", "same"), (3, "http://b/", "same"), (3, "http://b/", "same")],
        *[
            (None, "http://c/", "same"),
            (7, None, None),
            (8, "a b\r\nX: y", ""),
            (5, "", "other"),
        ],
        *[(9, "http://d/", nested_record), (10, "http://e/", large_payload)],
    ]
    path = str(tmp_path / "archives")
    warc.write_archives(pages(spark, rows), path, gzip_level=gzip_level)
    entries = warc.read_archives(spark, path)
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "string(payload)",
    )
    assert sort_rows(entries.selectExpr(*columns).collect()) == sort_rows(
        [
            (3, "http://b/", "response", None, 4, "same"),
            (3, "http://b/", "revisit", 3, 4, None),
            (5, "http://a/", "revisit", 3, 4, None),
            (None, "http://c/", "revisit", 3, 4, None),
            (7, None, "response", None, 0, ""),
            (8, "a%20b%0D%0AX:%20y", "revisit", 7, 0, None),
            (5, "", "response", None, 5, "other"),
            (9, "http://d/", "response", None, len(nested_record), nested_record),
            (10, "http://e/", "response", None, 18_000_000, large_payload),
        ]
    )
    headers = [row.fields for row in entries.select("fields").collect()]
    headers_by_id = {header["warc-record-id"]: header for header in headers}
    assert len(headers_by_id) == len(rows)
    for header in headers:
        original = headers_by_id[header.get("warc-refers-to", header["warc-record-id"])]
        assert original["warc-payload-digest"] == header["warc-payload-digest"]


def test_writes_standard_gzip_without_deduplicating_small_payloads(
    spark, tmp_path, no_broadcast
):
    rows = [(n, "u", "tiny" if n < 3 else "large enough") for n in range(6)]
    warc.write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=5)
    files = tmp_path.glob("out/*.warc.gz")
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (content.count(b"Type: response"), content.count(b"Type: revisit")) == (4, 2)


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize("streamed", [True, False])
def test_corrupt_ranges_are_quarantined_with_offsets(spark, tmp_path, streamed):
    first = make_resource_record(b"one")
    truncated = make_resource_record(b"two", True)[:-9]
    last = make_resource_record(b"three", True)
    (tmp_path / "é 100%41#.warc").write_bytes(
        b"junk" + first + truncated + last + b"WARC/1.1\r\n"
    )
    entries = warc.read_archives(spark, str(tmp_path), streamed=streamed)
    assert [
        bytes(row.payload) for row in warc.filter_valid_records(entries).collect()
    ] == [b"one", b"three"]
    assert [row[1:] for row in warc.quarantine(entries).collect()] == [
        (0, 4, "no version line"),
        (4 + len(first), len(truncated), "gzip member is cut off"),
        (4 + len(first + truncated + last), 10, "header is incomplete"),
    ]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"two", b"tw0", "block digest differs"),
        (b"Length: 3", b"Length: 99", "record does not end at its length"),
        (b"Length: 3", b"Length: -3", "length is no number"),
        (b"WARC-Date", b"WARC-Gate", "header is incomplete"),
        (b"WARC/1.1", b"WARC/x.1", "no version line"),
    ],
)
def test_validation_failure_reports_reason(old, new, reason):
    valid = make_resource_record(b"one")
    corrupt = make_resource_record(b"two").replace(old, new)
    _, corrupt_range, next_record = salvage_records(valid + corrupt + valid)
    assert (
        corrupt_range == CorruptRange(len(valid), len(valid + corrupt), reason)
        and next_record.payload == b"one"
    )


@pytest.mark.parametrize("zipped", [False, True])
def test_recovers_intact_records_after_random_corruption(zipped):
    rng = random.Random(1)
    for _ in range(300):
        payloads = [rng.randbytes(rng.randint(1, 300)) for _ in range(8)]
        records = [make_resource_record(payload, zipped) for payload in payloads]
        corrupt_indices = rng.sample(range(8), 3)
        for index in corrupt_indices:
            start, stop = sorted(rng.sample(range(len(records[index])), 2))
            junk = rng.choice(
                [b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", rng.randbytes(20)]
            )
            records[index] = records[index][:start] + junk + records[index][stop:]
        content = b"".join(records)
        intact = {
            payload
            for index, payload in enumerate(payloads)
            if index not in corrupt_indices
        }
        assert intact <= set(salvage_payloads(content)) <= set(payloads)
        items = salvage_records(content)
        assert (items[0].start, items[-1].stop) == (0, len(content))
        assert all(
            previous.stop == current.start for previous, current in pairwise(items)
        )


def test_reads_multi_record_gzip_member_and_skips_decompression_bomb():
    assert salvage_payloads(
        gzip.compress(make_resource_record(b"a") + b"junk" + make_resource_record(b"b"))
    ) == [b"a", b"b"]
    assert salvage_payloads(
        make_resource_record(bytes(2 * MAX_RECORD_BYTES), True)
        + make_resource_record(b"after", True)
    ) == [b"after"]


def test_oversized_uncompressed_record_yields_single_corrupt_range():
    oversized = make_resource_record(bytes(MAX_RECORD_BYTES + 1))
    corrupt_range, next_record = salvage_records(
        oversized + make_resource_record(b"after")
    )
    assert (
        corrupt_range == CorruptRange(0, len(oversized), "record is too large")
        and next_record.payload == b"after"
    )


def test_folded_header_is_parsed_as_single_value():
    (record,) = salvage_records(
        make_resource_record(b"one").replace(
            b"Date: 2020", b"Date: 2020\r\n \t01\r\n\t02"
        )
    )
    assert record.fields["warc-date"] == "2020 01 02"


@pytest.mark.parametrize("zipped", [False, True])
def test_finds_record_start_across_read_buffer_boundary(zipped):
    for length in range((1 << 15) - 16, (1 << 15) + 16):
        corrupt_range, record = salvage_records(
            bytes(length) + make_resource_record(b"one", zipped)
        )
        assert (corrupt_range.stop, record.payload) == (length, b"one")


@pytest.mark.parametrize("zipped", [False, True])
def test_peak_memory_scales_with_record_size_not_archive_size(tmp_path, zipped):
    records = make_resource_record(random.Random(2).randbytes(20_000), zipped) * 500
    (tmp_path / "a.warc").write_bytes(records + bytes(10_000_000) + records)
    tracemalloc.start()
    try:
        with (tmp_path / "a.warc").open("rb") as archive:
            item_types = [
                type(item)
                for item in warc_format.recover_records(archive, MAX_RECORD_BYTES)
            ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        item_types == [Record] * 500 + [CorruptRange] + [Record] * 500
        and peak < 1_000_000
    )


def test_on_disk_corruption_loses_only_affected_record(spark, tmp_path):
    path = tmp_path / "out"
    rows = [(n, "u", f"page {n}") for n in range(9)]
    warc.write_archives(pages(spark, rows).coalesce(1), str(path), gzip_level=None)
    (file,) = path.glob("*.warc")
    file.write_bytes(file.read_bytes().replace(b"page 4", b"page ?"))
    entries = warc.read_archives(spark, str(path)).collect()
    assert [row.page_id for row in entries] == [0, 1, 2, 3, None, 5, 6, 7, 8]
    assert entries[4].damage == "block digest differs"


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(make_resource_record(b"one", True))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./in", tmp_path.as_uri()
    )
    (record,) = warc.read_archives(spark, "viewfs://crawl/in").collect()
    assert record.payload == b"one"


def test_archived_pages_matches_reference_on_full_dataset(spark, small_data):
    source_pages = (
        pq.read_table(f"{small_data}/pages.parquet").sort_by("page_id").to_pylist()
    )
    first_id_by_html, expected = {}, []
    for page in source_pages:
        first_id = first_id_by_html.setdefault(page["html"], page["page_id"])
        type_and_ref = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (
                page["page_id"],
                len(page["html"].encode()),
                digest(page["html"]),
                *type_and_ref,
            )
        )
    assert sort_rows(queries.archived_pages(spark, small_data).collect()) == sort_rows(
        expected
    )
