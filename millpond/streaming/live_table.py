"""A table maintained incrementally by a streaming query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from millpond.storage.batch_table import BatchTable
from millpond.storage.bucketed_table import BucketedTable, MergeFunction
from millpond.storage.topics import discard
from millpond.streaming.flow import StreamingFlow, create_foreach_batch_flow


@dataclass(frozen=True)
class LiveTable:
    """A `table` and the streaming `flow` that updates it. The table can be read at any time."""

    flow: StreamingFlow
    table: BatchTable | BucketedTable

    def read_after_restart(self) -> DataFrame:
        """Process all available input, restarting once from the checkpoint, then read the table."""
        self.flow.drain_with_restart()
        return self.table.read()


def merge_into_table(
    stream_df: DataFrame, work_dir: str, bucket_key: Column, merge_fn: MergeFunction
) -> LiveTable:
    """Upsert each micro-batch, or the updated rows of a streaming aggregation, into a `BucketedTable`."""
    table = BucketedTable(
        stream_df.sparkSession, f"{work_dir}/table", stream_df.schema, bucket_key
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has(batch_no):
            # An aggregation only commits its state when its output is consumed, even for a replayed batch.
            discard(batch_df)
        else:
            table.upsert(batch_df, merge_fn, batch_no)

    return LiveTable(
        create_foreach_batch_flow(stream_df, work_dir, upsert_batch, mode="update"),
        table,
    )
