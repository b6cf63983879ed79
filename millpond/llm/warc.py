"""Write web pages to Zstandard-compressed WARC archives and read archives into DataFrames."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm import warc_format
from millpond.llm.frames import arrow_type, hint_no_broadcast, stored
from millpond.llm.warc_format import ArchiveEncoder, Record, WarcError
from millpond.llm.words import text_slices
from millpond.storage import files

RECORD_SCHEMA = (
    "archive string, offset long, error string, record_id string, record_type string, target_uri string, date string,"
    " refers_to string, payload_digest string, payload_bytes long, payload binary"
)
SUFFIX = ".warc.zst"

_PAGE_RECORD_ID = "<urn:millpond:page:{}:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 1 << 15
_DICTIONARY_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 24,
) -> None:
    """Write one WARC record per (page_id, url, html) row to files of about `archive_bytes` in a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the highest page_id gets a response record, and other or null ids get revisit records that refer to
    it. Duplicate rows produce duplicate records. A null url is written as about:blank. Other columns are ignored.
    Payloads are never truncated or split across files, and empty input produces no records.

    Spark's built-in writer commits the files, so task retries do not duplicate output on any file system.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    responses = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("holders"))
    )
    records = payloads.join(
        hint_no_broadcast(stored(responses.filter("holders > 1"))), "digest", "left"
    ).select(*payloads.columns, F.nullif("response_id", "page_id").alias("revisits"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = records.mapInArrow(
        partial(_encode_archives, date=date, archive_bytes=archive_bytes),
        "archive binary",
    )

    # The text format writes bytes unchanged. Use a skippable frame as the line separator so that readers ignore it.
    options = {
        "lineSep": warc_format.EMPTY_SKIPPABLE_FRAME.decode(),
        "maxRecordsPerFile": 1,
        "compression": "none",
    }
    archives.select(F.col("archive").cast("string")).write.options(**options).text(
        output_dir
    )
    for name in files.list_entry_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            files.rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 28,
    max_loaded_bytes: int = 1 << 26,
) -> DataFrame:
    """Read the .warc.zst files at `path` into one RECORD_SCHEMA row per record. Each file is read by a single task.

    payload_digest is the hex SHA-1 of the full payload and payload_bytes is its length. Revisit records have no
    payload, so both come from their headers. A record that is malformed or exceeds `max_record_bytes` fails the job
    when `strict` is set; otherwise it becomes a row with an `error`. Empty files produce no records.

    Spark loads files of up to `max_loaded_bytes` into memory. Larger ones are streamed through PyArrow's file systems.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    small_files = archives.filter(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = archives.filter(F.col("length") > max_loaded_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    decode = partial(
        _decode_archives,
        row_type=arrow_type(RECORD_SCHEMA),
        strict=strict,
        max_record_bytes=max_record_bytes,
    )
    return small_files.union(large_files).mapInArrow(decode, RECORD_SCHEMA)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page_id from a record id generated by `write_archives`, or null for any other id."""
    return F.regexp_extract(
        record_id, _PAGE_RECORD_ID.format(r"(-?\d+)", r"\w+"), 1
    ).try_cast("long")


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    revisits: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _PAGE_RECORD_ID.format(page_id, digest[:8]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if revisits is None:
        return warc_format.encode_record(fields, header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _PAGE_RECORD_ID.format(revisits, digest[:8]),
    }
    return warc_format.encode_record(fields, header)


def _encode_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in text_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    records = (_encode_page_record(date, **page) for page in pages)
    samples = _take_bytes(records, _DICTIONARY_SAMPLE_BYTES)
    encoder = ArchiveEncoder(samples, _DICTIONARY_BYTES)
    frames = map(encoder.frame, chain(samples, records))
    while archive_frames := _take_bytes(frames, archive_bytes):
        yield pa.record_batch(
            {"archive": [b"".join([encoder.preamble, *archive_frames])]}
        )


def _take_bytes(chunks: Iterator[bytes], num_bytes: int) -> list[bytes]:
    """Consume chunks until they total at least `num_bytes` or the iterator is exhausted."""
    batch = []
    for chunk in chunks:
        batch.append(chunk)
        if (num_bytes := num_bytes - len(chunk)) <= 0:
            break
    return batch


def _decode_archives(
    batches: Iterator[pa.RecordBatch],
    row_type: pa.StructType,
    strict: bool,
    max_record_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["content"]) for batch in batches
    ):
        with _open_archive(path, content) as stream:
            for offset, record in warc_format.read_archive(stream, max_record_bytes):
                if isinstance(record, WarcError) and strict:
                    raise WarcError(f"{path}, offset {offset}: {record}")
                row = (
                    {"error": str(record)}
                    if isinstance(record, WarcError)
                    else _record_to_row(record)
                )
                rows.append({"archive": path, "offset": offset, **row})
                buffered_bytes += len(path) + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _open_archive(path: str, content: pa.BinaryScalar) -> io.IOBase:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, location = FileSystem.from_uri(quote(path, safe=":/@"))
    return file_system.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    )


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    if fields["warc-type"] == "revisit":
        payload = None
        size = warc_format.parse_length(record.http_fields.get("content-length", ""))
    else:
        payload = record.payload
        size = len(record.payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": record.payload_sha1,
        "payload_bytes": size,
        "payload": payload,
    }
