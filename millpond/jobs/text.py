"""Pass-through job that publishes a stream of strings unchanged. Useful for smoke testing a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.plans.settings import DEFAULT_TOPIC
from millpond.storage.topics import SinkConfig, build_keyless_record
from millpond.streaming.flow import StreamingFlow


class TextJob:
    """Publishes each `message` in a stream as a keyless record. Null messages are quarantined.

    The default destination is a directory under `work_dir`, which `published` reads.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        work_dir: str,
        topic: str = DEFAULT_TOPIC,
        destination: SinkConfig | None = None,
    ) -> None:
        self._spark = messages_df.sparkSession
        self._messages = messages_df
        self._topic_folder = f"{work_dir}/topic"
        self._quarantine = f"{work_dir}/quarantine/table"
        record_columns = build_keyless_record(F.lit(topic), F.col("message"))
        self._records = (
            messages_df.filter(F.col("message").isNotNull())
            .withColumns(record_columns)
            .select(*record_columns)
        )
        topic_writer = (destination or SinkConfig.folder(self._topic_folder)).writer(
            self._records
        )
        quarantine_writer = SinkConfig.folder(self._quarantine).writer(
            messages_df.filter(F.col("message").isNull())
        )
        self.flows = [
            StreamingFlow(self._spark, topic_writer, f"{work_dir}/checkpoint"),
            StreamingFlow(
                self._spark, quarantine_writer, f"{work_dir}/quarantine/checkpoint"
            ),
        ]

    def drain(self) -> None:
        """Publish all messages available since the last checkpoint, then stop."""
        for flow in self.flows:
            flow.drain()

    def published(self) -> DataFrame:
        return self._spark.read.schema(self._records.schema).parquet(self._topic_folder)

    def quarantined(self) -> DataFrame:
        return self._spark.read.schema(self._messages.schema).parquet(self._quarantine)
