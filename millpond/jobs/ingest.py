"""Load published records into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.records import is_record
from millpond.sources.published import LOG_POSITION_COLUMNS, parse_records
from millpond.storage import files
from millpond.task_sizes import scoped_task_sizing

_LOG_METADATA_SCHEMA = (
    "run_id bigint, log_partition int, log_offset bigint, appended_ms bigint"
)


class RecordStore:
    """Manages two tables under `base_dir`: valid `records`, partitioned by run, and a `quarantine` for invalid rows.

    Loads are idempotent: only log positions that are not already stored are appended. Rerunning an interrupted
    load completes it.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._records_path = f"{base_dir}/records"
        self._quarantine_path = f"{base_dir}/quarantine"

    def load(self, topic_records_df: DataFrame) -> None:
        new_records_df = _filter_new_records(
            parse_records(topic_records_df), self.records()
        )
        text = F.coalesce("value", F.lit(""))
        status = F.when(text == "", "missing").otherwise("malformed").alias("status")
        invalid_df = topic_records_df.filter(~is_record(text)).select(
            *LOG_POSITION_COLUMNS, "appended_ms", status, "value"
        )
        with scoped_task_sizing(self._spark, topic_records_df.count()):
            # Rebalance to avoid small files while still splitting a large run across tasks.
            new_records_df.hint("rebalance", "run_id").write.mode("append").partitionBy(
                "run_id"
            ).parquet(self._records_path)
            _filter_new_records(invalid_df, self.quarantined()).write.mode(
                "append"
            ).parquet(self._quarantine_path)

    def records(self) -> DataFrame:
        return self._read(
            self._records_path, f"{_LOG_METADATA_SCHEMA}, seq bigint, latency_ms bigint"
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid rows with their raw `value` and a `status` of 'missing' or 'malformed'."""
        return self._read(
            self._quarantine_path,
            f"{_LOG_METADATA_SCHEMA}, status string, value string",
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        files.make_folder(self._spark, path)
        return self._spark.read.schema(schema).parquet(path)


def _filter_new_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return incoming_df.dropDuplicates(LOG_POSITION_COLUMNS).join(
        existing_df, LOG_POSITION_COLUMNS, "left_anti"
    )
