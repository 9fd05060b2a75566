"""Tests that WARC archives follow the standard layout and round-trip every page. All pages are synthetic."""

import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from dispense_recon.llm.queries import archived_pages
from dispense_recon.llm.warc import read_warc, write_warc
from dispense_recon.llm.warc_format import build_archives, encode_record, read_archive
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    sort_rows,
    make_unique_text,
    run_corpus_spec,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def decompress_archive(
    archive: bytes,
) -> tuple[zstandard.ZstdCompressionDict, list[bytes]]:
    """Return an archive's dictionary and decompressed frames, using only the zstandard codec."""
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        archive[8 : 8 + size], zstandard.DICT_TYPE_FULLDICT
    )
    remaining, records = archive[8 + size :], []
    while remaining.startswith(zstandard.FRAME_HEADER):
        frame = zstandard.get_frame_parameters(remaining)
        assert frame.dict_id == dictionary.dict_id() != 0 and frame.has_checksum
        reader = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(reader.decompress(remaining))
        assert frame.content_size == len(records[-1])
        remaining = reader.unused_data
    assert remaining in (b"", struct.pack("<II", 0x184D2A50, 1) + b"\n")
    return dictionary, records


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    boilerplate = f"<html><nav>{random.Random(12).randbytes(300).hex()}</nav>"
    rows = [
        (n, f"https://example.com/{n}", boilerplate + make_unique_text(n, 30))
        for n in range(600)
    ]
    captured_at = datetime(2024, 3, 10, 8, tzinfo=UTC)
    write_warc(
        table(spark, PAGES_SCHEMA, rows),
        str(tmp_path / "out"),
        captured_at,
        archive_bytes=40_000,
    )

    files = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    records = [record for file in files for record in decompress_archive(file)[1]]
    assert (
        len(files) > 3 and max(map(len, files)) < 42_000 and len(records) == len(rows)
    )
    for record in records:
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        assert b"\r\nWARC-Date: 2024-03-10T08:00:00Z\r\n" in header
        assert (
            header.endswith(b"Content-Length: %d" % (len(body) - 4))
            and body[-4:] == b"\r\n\r\n"
        )
    size_without_dictionary = sum(len(zstandard.compress(record)) for record in records)
    assert sum(map(len, files)) < 0.7 * size_without_dictionary


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (2, "", ""),
        (
            None,
            "https://example.com/é",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
        ),
        (
            -3,
            "https://example.com/a b\r\nWARC-Type: x",
            "\U0001f9e4" + make_unique_text(3, 600_000),
        ),
    ]
    write_warc(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)),
        str(tmp_path / "out"),
    )
    actual = read_warc(spark, str(tmp_path / "out")).toArrow()
    rows[-1] = (-3, "https://example.com/a%20b%0D%0AWARC-Type:%20x", rows[-1][2])
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    assert to_sorted_rows(actual, "page_id", "url", "payload") == sort_rows(expected)
    for digest, payload in to_sorted_rows(actual, "payload_digest", "payload"):
        assert digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"


def test_duplicate_payloads_of_at_least_100_bytes_refer_to_smallest_page_id(
    spark, tmp_path
):
    rows = [
        *((n, f"u{n}", "é" * 50) for n in range(300, 9, -1)),
        (1, "a", None),
        (2, "b", ""),
    ]
    rows += [(3, "c", "x" * 99), (4, "d", "x" * 99), (5, "e", "y" * 100)]
    table(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = archived_pages(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_corpus_spec("archived_pages", str(tmp_path)))
    assert to_sorted_rows(actual, "page_id", "refers_to") == [
        *((n, None) for n in (1, 2, 3, 4, 5, 10)),
        *((n, 10) for n in range(11, 301)),
    ]


def test_duplicate_rows_and_null_ids_each_produce_one_record(spark, tmp_path):
    rows = [(page_id, "u", "z" * 100) for page_id in (None, 1, 1, 2, 2)]
    table(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = to_sorted_rows(
        archived_pages(spark, str(tmp_path)), "page_id", "refers_to", "payload_bytes"
    )
    assert actual == [(None, 1, 100), *[(1, None, 100)] * 2, *[(2, 1, 100)] * 2]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_reads_third_party_archives_and_rejects_corrupt_ones():
    record = encode_record(
        {"WARC-Type": "resource", "Note": make_unique_text(1, 50)}, b"content"
    )
    (archive,) = build_archives([record], 1 << 20)
    dictionary, _ = decompress_archive(archive)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    compressed_dict_archive = (
        struct.pack("<II", 0x184D2A5D, len(compressed_dict)) + compressed_dict + frame
    )
    for variant in (archive, compressed_dict_archive, zstandard.compress(record)):
        assert [block for _, block in read_archive(variant)] == [b"content"]

    # These archives are deliberately corrupted.
    with pytest.raises(ValueError, match="damaged"):
        list(read_archive(zstandard.compress(record[:-6])))
    with pytest.raises(zstandard.ZstdError):
        list(read_archive(archive[:-1] + bytes([archive[-1] ^ 1])))


def test_archived_pages_matches_sql_spec(spark, medium_sample):
    expected = run_corpus_spec("archived_pages", medium_sample)
    assert_same_rows(archived_pages(spark, medium_sample), expected)
