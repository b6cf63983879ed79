"""Serialize and parse the `seq,latency` text records published by the sequenced job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.integers import as_column

# The wire format: latency is published as milliseconds divided by a million, such as "433,6.4E-5" for 64 ms.
MS_PER_LATENCY_UNIT = 1_000_000
RECORD_PATTERN = r"[0-9]{1,18},-?[0-9]{1,7}\.[0-9]+(E-[0-9])?"


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, the end anchor rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def to_wire_latency(latency_ms: Column | str) -> Column:
    """Convert a latency from milliseconds to the wire format's unit."""
    return as_column(latency_ms) / float(MS_PER_LATENCY_UNIT)


def format_record(seq: Column | str, latency: Column | str) -> Column:
    """Serialize a record as text. Spark formats doubles with the fewest digits that round-trip (25.5, 1.2E-5)."""
    return F.concat(
        as_column(seq).cast("string"), F.lit(","), as_column(latency).cast("string")
    )


def is_record(value: Column | str) -> Column:
    """Check whether `value` is a well-formed record. Returns null for null input."""
    return matches_fully(value, RECORD_PATTERN)


def record_seq(value: Column | str) -> Column:
    """Parse the sequence number from a well-formed record."""
    return F.substring_index(value, ",", 1).try_cast("long")


def record_latency_ms(value: Column | str) -> Column:
    """Parse the latency from a well-formed record as whole milliseconds, rounding half away from zero.

    The text is cast to decimal because a double would round some exact ties the wrong way.
    """
    return (
        F.substring_index(value, ",", -1).try_cast("decimal(14,6)")
        * MS_PER_LATENCY_UNIT
    ).cast("long")


def payload_bytes(payload: Column | str = "payload") -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")


def wall_clock_ms() -> Column:
    """Return the executor's wall-clock time per row, unlike `current_timestamp`, which is constant within a query."""
    return F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")
