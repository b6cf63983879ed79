"""Encode and parse WARC 1.1 records and Zstandard-compressed WARC files.

A file may start with a skippable frame containing a compression dictionary, which may itself be compressed. Each record
is stored in its own frame, so it can be decoded independently. Any other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)

# Supported WARC versions and required header fields.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when a WARC file or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record with lowercase field names. The payload is the content block without any HTTP header."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes
    payload_sha1: str | None


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def format_digest(sha1_hex: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def parse_record(data: bytes) -> Record:
    """Parse a record and validate its version, mandatory fields, length, trailing CRLFs and SHA-1 payload digest."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    if not all(":" in line or line.startswith((" ", "\t")) for line in lines):
        raise WarcError("a header line is not a named field")
    fields = _parse_header_fields(lines)
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or parse_length(fields["content-length"]) != len(block):
        raise WarcError(
            f"the frame does not end after a block of Content-Length {fields['content-length'][:20]}"
        )

    http_fields, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(
            http_header.decode("latin-1").split("\r\n")[1:]
        )
    expected_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        return Record(fields, http_fields, payload, expected_digest)
    actual_digest = hashlib.sha1(payload).hexdigest()
    if expected_digest not in (None, actual_digest) and "warc-truncated" not in fields:
        raise WarcError("the payload does not have its WARC-Payload-Digest")
    return Record(fields, http_fields, payload, actual_digest)


def parse_length(value: str) -> int | None:
    """Parse a length field. Return None unless it is a non-negative integer that safely fits in a long."""
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _parse_header_fields(lines: list[str]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _parse_sha1_digest(digest: str) -> str | None:
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            bytes.fromhex(value)
            if len(value) == 40
            else base64.b32decode(value, casefold=True)
        ).hex()
    except ValueError as error:
        raise WarcError(
            "WARC-Payload-Digest is neither base 32 nor hexadecimal"
        ) from error


class ArchiveEncoder:
    """Compresses records with a dictionary trained on `samples`, or without one if they are too few or too similar."""

    def __init__(self, samples: list[bytes], dictionary_bytes: int) -> None:
        try:
            # Setting the segment size and d-mer size skips the trainer's parameter search.
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, samples, k=200, d=8
            )
        except zstandard.ZstdError:
            dictionary, self.preamble = None, b""
        else:
            compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            self.preamble = (
                struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        self.frame = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        ).compress


def read_archive(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield (frame offset, record or error) for each record in a file, buffering one frame at a time.

    Reading continues after a malformed record. It stops with a final error once frame boundaries cannot be determined.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream, max_record_bytes):
            magic = int.from_bytes(frame[:4], "little")
            if magic == FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            elif magic == DICTIONARY_MAGIC and offset == 0:
                dictionary = frame[8:]
                if int.from_bytes(dictionary[:4], "little") == FRAME_MAGIC:
                    dictionary = _decompress(decompressor, dictionary, max_record_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(dictionary)
                )
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(error)


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame by following its block headers, without decompressing. Return empty bytes at EOF."""
    frame = bytearray(stream.read(1))

    def consume(num_bytes: int) -> int:
        """Read `num_bytes` into the frame and return the first four as a little-endian integer."""
        if len(frame) + num_bytes > max_bytes:
            raise WarcError(f"a frame has over {max_bytes} bytes")
        if len(chunk := stream.read(num_bytes)) < num_bytes:
            raise WarcError("the file ends inside a frame")
        frame.extend(chunk)
        return int.from_bytes(chunk[:4], "little")

    if not frame:
        return b""
    magic = frame[0] | consume(3) << 8
    if magic in SKIPPABLE_MAGICS:
        consume(consume(4))
    elif magic == FRAME_MAGIC:
        has_checksum = consume(1) >> 2 & 1
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = consume(3)
            consume(
                1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
            )
            is_last = block_header & 1
        consume(4 * has_checksum)
    else:
        raise WarcError("not a Zstandard frame")
    return bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"a record has over {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(error) from error
