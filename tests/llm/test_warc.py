"""Tests that WARC archives round-trip and that byte-range splits read each record exactly once."""

import gzip
import io
import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from cabstand import filesystem
from cabstand.llm.warc import read_archives, resolve_revisits, write_archives
from cabstand.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    encode_gzip_member,
)
from cabstand.sources.literals import inline_table
from tests.llm.corpora import prose, add_conflicting_columns
from tests.support.faults import stop_at
from tests.support.results import list_data_files, rows, values

PAGES_SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/"


def make_gzip_member(number: int, block: bytes, level: int = 6) -> bytes:
    return encode_gzip_member({"WARC-Type": "resource", "Number": number}, block, level)


def read_records_by_ranges(
    content: bytes, step: int, report_damage: bool = False
) -> list[Record]:
    reader = ArchiveReader(io.BytesIO(content), len(content), report_damage)
    starts = range(0, len(content), step)
    return [
        record for start in starts for record in reader.records(start, start + step)
    ]


def read_record_numbers_by_ranges(content: bytes, step: int) -> list[int]:
    return [
        int(record.headers["number"])
        for record in read_records_by_ranges(content, step)
    ]


@pytest.mark.parametrize("step", [1, 2, 97, 10_000])
def test_ranges_of_any_size_yield_each_record_once(step):
    content = b"".join(
        make_gzip_member(number, prose(number, number).encode()) for number in range(12)
    )
    assert read_record_numbers_by_ranges(content, step) == list(range(12))


@pytest.mark.parametrize("step", [997, 20_011, 70_001])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(step):
    random_bytes = random.Random(1).randbytes
    nested = b"".join(make_gzip_member(-1, random_bytes(3000)) for _ in range(50))
    payloads = [
        b"\x1f\x8b\x08" * 500,
        nested,
        gzip.compress(b"no record"),
        make_gzip_member(-1, b""),
        nested,
    ]
    # Compression level 0 stores payloads verbatim, so nested gzip members appear in the raw bytes.
    content = b"".join(
        make_gzip_member(number, block, 0) for number, block in enumerate(payloads)
    )
    assert read_record_numbers_by_ranges(content, step) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("step", [500, 30_000, 10**6])
@pytest.mark.parametrize("place", [0, 31_000, 150_000, -3])
def test_corrupt_archive_raises_by_default(step, place):
    random_bytes = random.Random(2).randbytes
    content = bytearray(
        b"".join(make_gzip_member(number, random_bytes(2000)) for number in range(100))
    )
    # One byte is corrupted on purpose.
    content[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_record_numbers_by_ranges(bytes(content), step)


@pytest.mark.parametrize("step", [500, 30_000, 70_001, 10**6])
@pytest.mark.parametrize(
    ("broken", "lost"),
    [([0], [0]), ([99], [99]), ([15, 60], [15, 60]), ([40, 43], [40, 41, 42, 43])],
)
def test_corruption_reporting_accounts_for_every_byte_once(step, broken, lost):
    random_bytes = random.Random(2).randbytes
    members = [make_gzip_member(number, random_bytes(2000)) for number in range(100)]
    content = bytearray(b"".join(members))
    offsets = list(accumulate(map(len, members), initial=0))
    # Some members are corrupted on purpose.
    for number in broken:
        content[offsets[number] + 20 * number] ^= 0xFF

    records = read_records_by_ranges(bytes(content), step, report_damage=True)

    assert [0, *(record.end for record in records)] == [
        *(record.start for record in records),
        len(content),
    ]
    intact = [
        int(record.headers["number"])
        for record in records
        if record.headers["warc-type"] != "damaged"
    ]
    assert intact == [number for number in range(100) if number not in lost]


@pytest.mark.parametrize(
    ("rest", "payload"),
    [
        (b"\nServer: old\n\nbody\r\n\r\nend", b"body\r\n\r\nend"),
        (
            b"\r\ntransfer-encoding: Chunked\r\n\r\n2;x\r\na\n\r\n3\r\n0\r\n\r\n0\r\n",
            b"a\n0\r\n",
        ),
        (b"\r\nTransfer-Encoding: chunked\r\n\r\nface\nis joined", b"face\nis joined"),
        (
            b"\r\n\r\n0\r\n\nTransfer-Encoding: chunked",
            b"0\r\n\nTransfer-Encoding: chunked",
        ),
        (b"\r\nServer: terse\r\n", b""),
    ],
)
def test_payload_is_http_body_regardless_of_framing(rest, payload):
    record = Record(
        0, 0, {"content-type": "application/http"}, b"HTTP/1.1 200 OK" + rest
    )
    assert record.payload == payload


def test_preserves_folded_and_repeated_header_values():
    header = (
        b"WARC/1.0\r\nNote: one\r\n\t two: 2\r\nTo: <a>\r\nto: <b>\r\nContent-Length: 0"
    )
    (record,) = read_records_by_ranges(gzip.compress(header + b"\r\n" * 4), 1000)
    assert record.headers == {
        "note": "one two: 2",
        "to": "<a>, <b>",
        "content-length": "0",
    }


def test_pages_round_trip_across_multiple_files_and_splits(spark, tmp_path):
    output_dir = str(tmp_path / "näme with space")
    large_html = "é" * 500
    pages = [
        *((page_id, f"{URL}{page_id}", prose(page_id)) for page_id in range(10, 70)),
        *((page_id, URL, large_html) for page_id in (1, 3, 2, 3, None)),
        *((page_id, URL, "x" * 999) for page_id in (4, 5)),
        (6, None, None),
        (7, URL, ""),
        (8, URL, "\r\n\r\nWARC/1.1\r\n\r\n\0"),
        (9, URL, prose(9, 400_000)),
    ]
    pages_df = add_conflicting_columns(
        inline_table(spark, pages, PAGES_SCHEMA).coalesce(2)
    )

    assert len(write_archives(pages_df, output_dir, archive_bytes=10_000)) > 3

    records = read_archives(spark, output_dir, split_bytes=3000)
    actual = rows(
        resolve_revisits(records, "payload"),
        "int(headers['page-id'])",
        "url",
        "payload",
    )
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in pages]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    revisits = records.filter("record_type = 'revisit'")
    assert rows(revisits, "headers['page-id']", "payload") == [
        (None, b""),
        ("1", b""),
        ("2", b""),
    ]


def test_crlf_in_url_does_not_inject_header(spark, tmp_path):
    write_archives(
        inline_table(spark, [(1, "a\r\nWARC-Type: x", "")], PAGES_SCHEMA), str(tmp_path)
    )
    records = read_archives(spark, str(tmp_path))
    assert rows(records, "record_type", "url") == [("response", "a%0D%0AWARC-Type: x")]


def test_empty_input_writes_no_files_and_empty_file_yields_no_records(spark, tmp_path):
    assert write_archives(inline_table(spark, [], PAGES_SCHEMA), str(tmp_path)) == []
    assert read_archives(spark, str(tmp_path)).isEmpty()
    (tmp_path / "empty.warc.gz").touch()
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_interrupted_write_leaves_no_data_files(spark, tmp_path):
    with stop_at(filesystem, "rename"):
        write_archives(
            inline_table(spark, [(1, URL, "a")], PAGES_SCHEMA), str(tmp_path)
        )
    assert not list_data_files(tmp_path)


def test_truncated_file_fails_job_with_file_name_in_error(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(0, b"a") + make_gzip_member(1, b"b")[:-5]
    )
    with pytest.raises(PythonException, match="cut.warc.gz: the member at byte"):
        values(read_archives(spark, str(tmp_path)), "offset")


def test_truncation_can_be_reported_alongside_intact_records(spark, tmp_path):
    intact = make_gzip_member(0, b"a")
    (tmp_path / "cut.warc.gz").write_bytes(intact + make_gzip_member(1, b"b")[:30])
    records = read_archives(spark, str(tmp_path), split_bytes=20, report_damage=True)
    actual = rows(
        records, "offset", "record_type", "headers['damaged-bytes']", "payload"
    )
    assert actual == [(0, "resource", None, b"a"), (len(intact), "damaged", "30", b"")]
