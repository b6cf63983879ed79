import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException

from millpond.llm import queries
from millpond.llm.warc import parse_page_id, read_archives, write_archives
from millpond.llm.warc_format import (
    DICTIONARY_MAGIC,
    EMPTY_SKIPPABLE_FRAME,
    WarcError,
    encode_record,
    read_archive,
)
from tests.llm.corpus import RandomTextGenerator, table, with_conflicting_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
VALID_RECORD = encode_record(HEADER_FIELDS, b"hello")


def sha1(html):
    return hashlib.sha1((html or "").encode()).hexdigest()


def parse_payloads_or_errors(data, max_bytes=1 << 20):
    records = (record for _, record in read_archive(io.BytesIO(data), max_bytes))
    return [
        str(record) if isinstance(record, WarcError) else record.payload
        for record in records
    ]


@pytest.mark.parametrize("max_loaded_bytes", [1 << 26, 0], ids=["loaded", "streamed"])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, max_loaded_bytes):
    generator = RandomTextGenerator(1)
    archive_dir = str(tmp_path / "some archives")
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    pages = [
        (n, f"http://example.com/{n}", f"<html><p>{generator.text(200)}</p></html>")
        for n in range(100, 300)
    ]
    pages += [
        (n, "http://example.com/", html)
        for n, html in enumerate([at_threshold] * 3 + [below_threshold] * 2, -1)
    ]
    pages += [
        (10, None, None),
        (11, "a\r\nWARC-Type: b", ""),
        (12, "é", "\r\n\r\nWARC/1.1\0"),
    ]
    pages += [(13, "", "z" * 3_000_000)]
    pages += [pages[200], pages[202], (None, "http://example.com/", at_threshold)]
    pages_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).coalesce(2)
    write_archives(
        pages_df, archive_dir, datetime(2024, 5, 1, tzinfo=UTC), archive_bytes=40_000
    )

    records = read_archives(spark, archive_dir, max_loaded_bytes=max_loaded_bytes)
    columns = [
        parse_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to"),
    ]
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 1, None)
            if html == at_threshold and page_id != 1
            else ("response", None, payload)
        )
        expected[page_id, len(payload), sha1(html), *record_fields] += 1
    assert to_multiset(records, *columns, "payload") == expected
    assert to_multiset(records, "date") == {("2024-05-01T00:00:00Z",): len(pages)}
    assert {("about:blank",), ("a%0D%0AWARC-Type:%20b",), ("é",)} <= set(
        to_multiset(records, "target_uri")
    )
    assert len(to_multiset(records, "archive")) > 2


def test_archive_is_readable_by_standard_zstd_decoder(spark, work_dir):
    generator = RandomTextGenerator(2)
    write_archives(
        table(
            spark, [(n, "u", generator.text(100)) for n in range(200)], PAGES_SCHEMA
        ).coalesce(1),
        work_dir,
    )
    (archive,) = Path(work_dir).glob("*.warc.zst")
    data = archive.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == DICTIONARY_MAGIC
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        data, read_across_frames=True
    )
    assert reader.read().count(b"WARC/1.1\r\n") == 200


@pytest.mark.parametrize(
    "pack",
    [bytes, zstandard.compress],
    ids=["plain dictionary", "compressed dictionary"],
)
def test_reads_third_party_archives_with_embedded_dictionary(pack):
    dictionary = zstandard.train_dictionary(
        2000, [encode_record(HEADER_FIELDS, b"%d" % n * 20) for n in range(300)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    dict_bytes = pack(dictionary.as_bytes())
    folded_header_record = VALID_RECORD.replace(b"WARC-Date: ", b"warc-date:\r\n\t")
    data = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dict_bytes))
        + dict_bytes
        + compress(VALID_RECORD)
        + EMPTY_SKIPPABLE_FRAME
    )
    assert parse_payloads_or_errors(data + compress(folded_header_record)) == [
        b"hello",
        b"hello",
    ]
    assert "ictionary" in parse_payloads_or_errors(compress(VALID_RECORD))[0]


# These records are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "missing warc-date"),
        (
            VALID_RECORD.replace(b"Content-Length: 5", b"Content-Length: 6"),
            "Content-Length 6",
        ),
        (
            VALID_RECORD.replace(b"Content-Length: 5", b"Content-Length: +5"),
            "Content-Length +5",
        ),
        (VALID_RECORD.replace(b"WARC-Type:", b"stray\r\nWARC-Type:"), "named field"),
        (VALID_RECORD[:-2], "does not end"),
        (VALID_RECORD + VALID_RECORD, "does not end"),
        (
            encode_record(
                {**HEADER_FIELDS, "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"hello"
            ),
            "WARC-Payload-Digest",
        ),
        (encode_record(HEADER_FIELDS, bytes(2 << 20)), "over 1048576 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_invalid_record_and_continues(record, complaint):
    error, payload = parse_payloads_or_errors(
        zstandard.compress(record) + zstandard.compress(VALID_RECORD)
    )
    assert complaint in error and payload == b"hello"


def test_corrupt_file_fails_job_only_in_strict_mode(spark, tmp_path):
    # These files are deliberately corrupted for the test.
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    contents = {
        "cut": frame + frame[:-3],
        "junk": frame + b"junk",
        "flipped": frame[:-4] + bytes(4) + frame,
    }
    contents["empty"] = b""
    for name, data in contents.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    with pytest.raises(PySparkException, match="WarcError"):
        read_archives(spark, str(tmp_path)).collect()
    records = read_archives(spark, str(tmp_path), strict=False).collect()
    outcomes = Counter((record.payload, record.error is None) for record in records)
    assert outcomes == {(b"hello", True): 3, (None, False): 3}


def test_empty_table_writes_no_records(spark, work_dir):
    write_archives(table(spark, [], PAGES_SCHEMA), work_dir)
    assert read_archives(spark, work_dir).collect() == []


def test_query_round_trips_all_sample_pages(spark, data_root):
    pages = queries.read_corpus_table(spark, f"{data_root}/sf0.01", "pages").collect()
    archived = queries.archived_pages(spark, f"{data_root}/sf0.01")
    expected = Counter(
        (page.page_id, len(page.html.encode()), sha1(page.html)) for page in pages
    )
    assert (
        to_multiset(archived, "page_id", "payload_bytes", "payload_digest") == expected
    )
