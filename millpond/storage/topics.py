"""Sinks for publishing records: Kafka, a file-based substitute for it, or a no-op sink."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millpond.functions.records import matches_fully
from millpond.storage import files
from millpond.storage.workspace import write_once
from millpond.task_sizes import MAX_TASK_BYTES

# Columns expected by the Kafka sink.
RECORD_COLUMNS = ["topic", "key", "value"]

_PLAIN_TOPIC_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}"


@dataclass(frozen=True)
class SinkConfig:
    """The Spark format name and options of a streaming sink."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, path: str) -> SinkConfig:
        """Create a Parquet sink. Readers see each batch exactly once, even across restarts."""
        # Cap the row group size, since readers cannot split a row group across tasks.
        return cls("parquet", {"path": path, "parquet.block.size": str(MAX_TASK_BYTES)})

    @classmethod
    def kafka(cls, bootstrap_servers: str) -> SinkConfig:
        """Create an at-least-once Kafka sink for the topic, key and value columns. Requires Spark's Kafka connector."""
        return cls("kafka", {"kafka.bootstrap.servers": bootstrap_servers})

    @classmethod
    def discard(cls) -> SinkConfig:
        """Create a no-op sink that consumes all rows without writing them."""
        return cls("noop")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format(self.format).options(**self.options)

    def send(self, df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. File sink writes are exactly-once, even when retrying after a partial write."""
        spark = df.sparkSession
        options = dict(self.options)
        if (output_path := options.pop("path", None)) is None:
            df.write.format(self.format).options(**options).mode("append").save()
            return
        staging_path = f"{output_path}/_batches/{batch_no}"
        write_once(df, staging_path, self.format, **options)
        for name in files.list_entry_names(spark, staging_path):
            files.rename(spark, f"{staging_path}/{name}", f"{output_path}/{name}")


def discard(df: DataFrame) -> None:
    """Fully evaluate a batch without writing any output."""
    df.write.format("noop").mode("append").save()


def build_keyless_record(topic: Column, value: Column) -> dict[str, Column]:
    """Build the RECORD_COLUMNS with a null key, so records can be distributed freely across topic partitions."""
    return {"topic": topic, "key": F.lit(None).cast("string"), "value": value}


def topic_folder_name(topic: Column) -> Column:
    """Return a topic's folder name: the topic itself if it is short and path-safe, otherwise its hash."""
    hashed_name = F.concat(F.lit("~"), F.sha2(topic, 256))
    return F.when(matches_fully(topic, _PLAIN_TOPIC_PATTERN), topic).otherwise(
        hashed_name
    )
