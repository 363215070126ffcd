"""Test WARC round trips and corruption reporting. All records are synthetic."""

import base64
import hashlib
import io
import struct
from random import Random

import pytest
import zstandard

from jobtrail.llm import queries
from jobtrail.llm.warc import read_warc, write_warc
from jobtrail.llm.warc_format import (
    Record,
    dictionary_frame,
    format_record,
    read_archive,
)
from tests.comparing import as_tuples
from tests.llm.corpus import random_prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-06T10:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = format_record(HEADERS, b"hello")


def compress_record(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def read_payloads_or_errors(archive: bytes, **options) -> list[bytes | str]:
    results = (result for _, _, result in read_archive(io.BytesIO(archive), **options))
    return [
        result.payload if isinstance(result, Record) else str(result)
        for result in results
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_reads_dictionary_from_leading_frame(compressed):
    rng = Random(0)
    blocks = [random_prose(rng, 50).encode() for _ in range(200)]
    records = [format_record(HEADERS, block) for block in blocks]
    dictionary = zstandard.train_dictionary(4096, records)
    dict_bytes = dictionary.as_bytes()
    raw_dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    frames = extension_frame.join(
        compress_record(record, dict_data=dictionary) for record in records
    )
    assert (
        read_payloads_or_errors(
            (dictionary_frame(dict_bytes) if compressed else raw_dict_frame) + frames
        )
        == blocks
    )
    assert not set(read_payloads_or_errors(frames)) & set(blocks)


def test_reads_all_block_types_without_content_size():
    blocks = [
        b"",
        bytes(400_000),
        Random(1).randbytes(2_500_000) + compress_record(VALID_RECORD),
    ]
    frames = (
        compress_record(format_record(HEADERS, block), write_content_size=False)
        for block in blocks
    )
    assert read_payloads_or_errors(b"".join(frames)) == blocks


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (
            compress_record(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")),
            "no WARC header",
        ),
        (
            compress_record(VALID_RECORD.replace(b"WARC-Date", b"Other")),
            "missing header warc-date",
        ),
        (
            compress_record(VALID_RECORD.replace(b"2025-01-06", b"yesterday")),
            "malformed warc-date",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: -5")),
            "malformed content-length",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "does not end after",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: 50")),
            "does not end after",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Type:", b"Type")),
            "malformed header line",
        ),
        (
            compress_record(VALID_RECORD.replace(b"hello", b"jello")),
            "wrong warc-block-digest",
        ),
        (compress_record(VALID_RECORD + VALID_RECORD), "does not end after"),
        (compress_record(VALID_RECORD)[:-4] + b"1234", "checksum"),
        (compress_record(format_record(HEADERS, bytes(5000))), "larger than"),
        (b"stray bytes" * 300_000, "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, fault):
    before, error, after = read_payloads_or_errors(
        compress_record(VALID_RECORD) + damaged + compress_record(VALID_RECORD),
        max_record_bytes=4000,
    )
    assert (before, after) == (b"hello", b"hello") and fault in error


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_record(VALID_RECORD) + compress_record(VALID_RECORD)[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    records = read_warc(spark, str(tmp_path), strict=False, whole_files=True)
    assert as_tuples(
        records.selectExpr("offset", "payload", "error LIKE '%cut off%'")
    ) == [
        (0, b"hello", None),
        (len(compress_record(VALID_RECORD)), None, True),
    ]
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    rng = Random(2)
    html_bodies = [f"<p>{random_prose(rng, 60)}</p>" for _ in range(100)]
    html_bodies += [html_bodies[0]] * 50 + [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n😀",
        random_prose(rng, 200_000),
    ]
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: x/é"]
    rows = [
        (page_id, urls[page_id % 3], html) for page_id, html in enumerate(html_bodies)
    ]
    rows.append(rows[149])
    with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    latest_id_by_html = {
        html or "": page_id for page_id, html in enumerate(html_bodies)
    }
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_page_id = latest_id_by_html[html or ""]
        type_and_ref = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    archive_dir = tmp_path / "the archives"
    assert as_tuples(
        queries.archived_pages(spark, str(tmp_path), str(archive_dir))
    ) == sorted(expected)
    assert {file.read_bytes()[:4] for file in archive_dir.glob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }
    assert as_tuples(read_warc(spark, str(archive_dir)).select("url").distinct()) == [
        ("about:blank",),
        ("http://example.com/a%20b%0D%0AWARC-Type:%20x/%C3%A9",),
    ]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path), revisit_from_bytes=3)
    assert as_tuples(
        read_warc(spark, str(tmp_path)).select("record_type", "payload")
    ) == [
        *[("response", b"ab")] * 2,
        *[("response", b"abc")] * 2,
        ("revisit", b""),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
