"""Read the records that runs published to the broker and parse them into numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.records import is_record, record_latency_ms, record_seq
from millpond.sources.tables import read_table

# A record's position in the broker log. Rows with the same position are duplicates.
LOG_POSITION_COLUMNS = ["run_id", "log_partition", "log_offset"]


def parse_records(topic_records: DataFrame) -> DataFrame:
    """Parse `seq` and `latency_ms` from a table or stream, dropping malformed rows.

    Duplicates are kept: they do not affect min, max or set aggregates, and `count_records` deduplicates them.
    """
    return topic_records.filter(is_record("value")).select(
        *LOG_POSITION_COLUMNS,
        "appended_ms",
        record_seq("value").alias("seq"),
        record_latency_ms("value").alias("latency_ms"),
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `topic_records` table and parse it with `parse_records`."""
    return parse_records(read_table(spark, data_dir, "topic_records"))


def count_records(records: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct `records` per group.

    Offsets are aggregated into bitsets, so adjacent records in a group are shuffled as one row.
    """
    return (
        records.groupBy(
            *dict.fromkeys([*keys, "run_id", "log_partition"]),
            bitsets.word_index("log_offset"),
        )
        .agg(bitsets.bitset_agg("log_offset").alias("offsets"))
        .groupBy(*keys)
        .agg(F.sum(F.bit_count("offsets")).alias("records"))
    )
