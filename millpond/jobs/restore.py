"""Apply an event log to saved buffers and write the result with the same schema, ready for the next restore."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.records import payload_bytes
from millpond.operators.keyed_buffers import restore_keyed_buffers
from millpond.operators.padded_buffers import BUFFER, restore_padded
from millpond.plans.chain import Stage
from millpond.session import DISABLE_NESTED_VECTORIZED_READER_CONF, scoped_conf
from millpond.storage.workspace import materialize, write_table


def update_key_state(
    saved_state_df: DataFrame, events_df: DataFrame, stages: Sequence[Stage], path: str
) -> DataFrame:
    """Write the keyed buffers to a new `path` and return their entries. Restored entries have a null `event_id`."""
    buffers_df = materialize(restore_keyed_buffers(saved_state_df, events_df, stages))
    write_table(buffers_df.select(*saved_state_df.columns), path)
    entries_df = buffers_df.select(
        "*", F.posexplode("payloads").alias("index", "payload")
    )
    slot = F.col("index") + 1
    event_id = F.get("event_ids", "index")
    return entries_df.select(
        "stage", "event_key", slot.alias("slot"), "payload", event_id.alias("event_id")
    )


def update_partition_state(
    saved_state_df: DataFrame,
    emissions_df: DataFrame,
    stages: Sequence[Stage],
    parallelism: int,
    path: str,
) -> DataFrame:
    """Write the padded buffers to a new `path` and return a summary of each non-empty buffer."""
    with scoped_conf(
        saved_state_df.sparkSession, DISABLE_NESTED_VECTORIZED_READER_CONF
    ):
        restored = restore_padded(saved_state_df, emissions_df, stages, parallelism)
        summary_df = write_table(restored.buffers, path).select(
            *BUFFER,
            F.size("payloads").cast("long").alias("entries"),
            payload_bytes(F.concat_ws("", "payloads")).alias("payload_bytes"),
            F.get("payloads", 0).alias("oldest_payload"),
        )
        return materialize(
            summary_df.filter(F.col("entries") > 0)
            .join(restored.survivors, BUFFER, "left")
            .select(
                *BUFFER,
                "entries",
                "restored_entries",
                "payload_bytes",
                "oldest_payload",
            )
        )
