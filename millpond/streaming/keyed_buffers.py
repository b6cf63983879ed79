"""Streaming keyed buffers.

Key cardinality is unbounded, and a Python stateful operator takes milliseconds per key. Buffers are therefore stored
as rows in a table bucketed by key hash, and each batch is merged in with the same operator used for stored logs.
The number of rows stored per key never exceeds its capacity, and no buffer has to fit in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.keyed_buffers import (
    explode_by_stage,
    get_latest_per_key,
    evict_displaced_entries,
    explode_saved_buffers,
    drop_null_keys,
)
from millpond.operators.latest import keep_latest_by_window
from millpond.storage.bucketed_table import BucketedTable
from millpond.streaming.live_table import LiveTable, merge_into_table
from millpond.streaming.stage_buffers import StageBuffers

ENTRY_COLUMNS = ["event_key", "event_id", "payload"]


def create_buffer_table(spark: SparkSession, path: str) -> BucketedTable:
    """Create a table of buffer entries, bucketed by event key."""
    return BucketedTable(
        spark,
        path,
        "event_key bigint, event_id bigint, payload string",
        F.hash("event_key"),
    )


def maintain_keyed_buffers(
    events: DataFrame, work_dir: str, capacity: int
) -> LiveTable:
    """Keep the latest `capacity` events per key. A late row only evicts a smaller ID, and duplicates are ignored."""
    return merge_into_table(
        drop_null_keys(events).select(*ENTRY_COLUMNS),
        work_dir,
        F.hash("event_key"),
        partial(_get_latest_entries, capacity),
    )


class KeyedBuffers(StageBuffers):
    """Stores one buffer per key at the largest stage capacity, which serves all stages since they share the key."""

    def entries(self) -> DataFrame:
        ranked_df = keep_latest_by_window(
            self.table.read(), ["event_key"], "event_id", self._depth()
        )
        origin = F.lit(self._period_no).alias("origin")
        added_df = explode_by_stage(ranked_df, self._stages).select(
            "stage", *ENTRY_COLUMNS, origin, "age"
        )
        return (
            added_df
            if self._inherited is None
            else added_df.unionByName(
                evict_displaced_entries(self._inherited, ranked_df, self._stages)
            )
        )

    def _saved_entries(self, saved_state_df: DataFrame) -> DataFrame:
        return explode_saved_buffers(saved_state_df, self._wanted)

    def _table_at(self, path: str) -> BucketedTable:
        return create_buffer_table(self._spark, path)

    def _store(self, events: DataFrame, batch_no: int) -> None:
        self.table.upsert(
            drop_null_keys(events).select(*ENTRY_COLUMNS),
            partial(_get_latest_entries, self._depth()),
            batch_no,
        )

    def _depth(self) -> int:
        """Return the number of events to store per key.

        Even if every stage has zero capacity, one event is needed to detect that inherited entries were evicted.
        """
        return max(
            int(self._inherited is not None),
            *(stage.capacity for stage in self._stages),
        )


def _get_latest_entries(capacity: int, events: DataFrame) -> DataFrame:
    return get_latest_per_key(events, capacity).select(*ENTRY_COLUMNS)
