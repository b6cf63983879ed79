"""Maintain a table of the latest events per key through periodic incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.operators.keyed_buffers import get_latest_per_key, drop_null_keys
from millpond.operators.skew import join_lookup
from millpond.storage.batch_table import BatchTable
from millpond.storage.workspace import cached, materialize, scratch_scope
from millpond.streaming.keyed_buffers import ENTRY_COLUMNS, create_buffer_table


class KeyedBufferStore:
    """Stores the top `capacity` events per key by event id, with an audit table of row counts for each load."""

    def __init__(self, spark: SparkSession, base_dir: str, capacity: int) -> None:
        self._capacity = capacity
        self._table = create_buffer_table(spark, f"{base_dir}/table")
        ledger_schema = "load_no bigint, offered bigint, inserted bigint, evicted bigint, table_rows bigint"
        self._ledger = BatchTable(spark, f"{base_dir}/ledger", ledger_schema)

    def apply_load(self, events_df: DataFrame, load_no: int) -> None:
        """Merge one load. Loads must be applied in ascending order; reapplying one is a no-op.

        Only keys present in the load are ranked and counted, and only their buckets are rewritten.
        """
        if self._ledger.has(load_no):
            return
        incoming_df = drop_null_keys(events_df).select(*ENTRY_COLUMNS)
        affected_buckets = self._table.touched_by(incoming_df)
        keys_df = incoming_df.select("event_key").distinct()
        existing_df = self._table.read(affected_buckets, before=load_no)
        candidates_df = _merge_offered_and_stored(
            incoming_df, join_lookup(existing_df, keys_df, ["event_key"], "left_semi")
        )
        with cached(candidates_df), cached(
            get_latest_per_key(candidates_df, self._capacity)
        ) as latest_df:
            unchanged_df = join_lookup(existing_df, keys_df, ["event_key"], "left_anti")
            self._table.rewrite(
                affected_buckets,
                latest_df.select(*ENTRY_COLUMNS).unionByName(unchanged_df),
                load_no,
            )
            self._ledger.append(
                self._count_changes(candidates_df, latest_df, load_no), load_no
            )

    def catch_up(self, events_df: DataFrame, period_ms: int) -> None:
        """Split events into one load per period of emitted_ms and apply the loads after the last completed one."""
        load_no_col = floor_div("emitted_ms", period_ms)
        pending_df = events_df.dropna(subset=["event_key", "emitted_ms"]).select(
            *ENTRY_COLUMNS, load_no_col.alias("load_no")
        )
        if (last_load_no := self._ledger.last_batch_no()) is not None:
            pending_df = pending_df.filter(F.col("load_no") > last_load_no)
        with scratch_scope():
            # Partition by load_no so the log is scanned once instead of once per load.
            loads_df = materialize(pending_df, "load_no")
            for (load_no,) in (
                loads_df.select("load_no")
                .distinct()
                .orderBy("load_no")
                .toLocalIterator()
            ):
                self.apply_load(loads_df.filter(F.col("load_no") == load_no), load_no)

    def read(self) -> DataFrame:
        return self._table.read()

    def ledger(self) -> DataFrame:
        return self._ledger.read()

    def _count_changes(
        self, candidates_df: DataFrame, latest_df: DataFrame, load_no: int
    ) -> DataFrame:
        previous_row_count = (
            self.ledger().agg(F.max_by("table_rows", "load_no")).first()[0] or 0
        )
        before_df = candidates_df.selectExpr(
            "is_offered", "was_stored", "false as is_kept"
        )
        after_df = latest_df.selectExpr("is_offered", "was_stored", "true as is_kept")
        return before_df.union(after_df).selectExpr(
            f"{load_no}L as load_no",
            "count_if(is_offered and not is_kept) as offered",
            "count_if(is_offered and is_kept) as inserted",
            "count_if(was_stored and not is_kept) - count_if(was_stored and is_kept) as evicted",
            f"{previous_row_count}L - count_if(was_stored and not is_kept) + count_if(is_kept) as table_rows",
        )


def _merge_offered_and_stored(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Union and deduplicate the events, flagging incoming ones as `is_offered` and existing ones as `was_stored`."""
    combined_df = incoming_df.withColumn("is_offered", F.lit(True)).unionByName(
        existing_df.withColumn("is_offered", F.lit(False))
    )
    is_offered = F.col("is_offered")
    return combined_df.groupBy(*ENTRY_COLUMNS).agg(
        F.max(is_offered).alias("is_offered"), F.max(~is_offered).alias("was_stored")
    )
