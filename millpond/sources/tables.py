"""Log table schemas and readers. Schemas are always declared, never inferred. `_ms` means epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # The settings of each submitted run; null means that a setting was not specified.
    "bench_runs": (
        "run_id bigint, topic string, sg int, rps bigint, statesize bigint, stateratio string, parallelism int,"
        " submitted_at timestamp_ntz"
    ),
    # Every emission of the sequenced source. Rows with the same (run_id, seq, attempt) are duplicates.
    "source_events": "run_id bigint, seq bigint, attempt int, payload string, emitted_ms bigint",
    # Text dump of the first-seen store from earlier executions. Rows with the same (run_id, entry_key) are duplicates.
    "registry_entries": "run_id bigint, entry_key string, entry_value string",
    # Records published by runs. Rows with the same (run_id, log_partition, log_offset) are duplicates.
    "topic_records": (
        "run_id bigint, topic string, log_partition int, log_offset bigint, appended_ms bigint, value string"
    ),
    # One row per snapshot of one region of a run.
    "snapshot_log": (
        "snapshot_id bigint, run_id bigint, region_no int, started_ms bigint, completed_ms bigint,"
        " state_bytes bigint, next_seqs array<bigint>"
    ),
    # Failures reported by monitors; one failure may be reported under several ids.
    "run_failures": (
        "failure_id bigint, run_id bigint, attempt int, failed_ms bigint, restored_ms bigint, region_no int,"
        " cause string"
    ),
    # The input of the keyed job. Rows with the same event_id are duplicates.
    "keyed_events": "event_id bigint, event_key bigint, payload string, emitted_ms bigint",
    # Saved buffers, oldest payload first.
    "saved_key_state": "event_key bigint, stage string, payloads array<string>",
    "saved_partition_state": "run_id bigint, stage string, partition_no int, payloads array<string>",
    # The input of the plain text job.
    "text_messages": "message string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: int | str
) -> DataFrame:
    """Read a table as a stream. If it is a folder, files added to it later are picked up too."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return stream_files(
        spark, table_path(data_dir, f"{{{table_name}}}"), SCHEMAS[table_name], **options
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: int | str
) -> DataFrame:
    # The default maxFileAge would skip files more than a week older than the newest one read so far.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )
