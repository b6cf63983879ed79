"""Keyed buffers over a stored log: every key retains its events with the highest ids, up to a capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.operators.latest import keep_latest, last_entries
from millpond.operators.running import running_count, with_running_aggregates
from millpond.operators.skew import join_lookup, get_max_group_rows
from millpond.plans.chain import Stage, explode_stages


def drop_null_keys(events: DataFrame) -> DataFrame:
    """Drop events with a null key, since they belong to no buffer."""
    return events.filter(F.col("event_key").isNotNull())


def get_latest_per_key(events: DataFrame, capacity: int) -> DataFrame:
    """Return the latest `capacity` events per key, with a 1-based `slot` numbered oldest first."""
    return (
        _get_retained_events(events, capacity)
        .withColumn("slot", _slot(capacity))
        .drop("age", "held")
    )


def build_keyed_stage_buffers(events: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return the events each `stage` retains per key. All stages see the same events, so they share one ranking."""
    ranked = _get_retained_events(events, max(stage.capacity for stage in stages))
    buffers = explode_by_stage(ranked, stages).withColumn(
        "slot", _slot(F.col("capacity"))
    )
    return buffers.drop("age", "held", "capacity")


def explode_by_stage(ranked: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Explode each event into one row per `stage` whose `capacity` is at least the event's `age`."""
    return ranked.select("*", explode_stages(stages)).filter(
        F.col("age") <= F.col("capacity")
    )


def explode_saved_buffers(
    saved_buffers: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Explode saved buffers into entries with an `age` (1 for the last entry), `origin` 0 and a null event_id."""
    stage_buffers = saved_buffers.filter(
        F.col("stage").isin([stage.name for stage in stages])
    )
    length = F.size("payloads").alias("length")
    entry = F.posexplode("payloads").alias("index", "payload")
    return stage_buffers.select("stage", "event_key", length, entry).selectExpr(
        "stage",
        "event_key",
        "cast(null as bigint) as event_id",
        "payload",
        "0 as origin",
        "length - index as age",
    )


def evict_displaced_entries(
    entries: DataFrame, ranked: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Return the `entries` that remain after appending the newer `ranked` events, which must have `age` and `held`.

    Eviction is triggered only by a new event, so an idle key may stay above capacity.
    """
    arrival_counts = ranked.filter(F.col("age") == 1).select(
        "event_key", "held", explode_stages(stages)
    )
    return (
        join_lookup(entries, arrival_counts, ["stage", "event_key"], "left")
        .withColumn("age", F.col("age") + F.zeroifnull("held"))
        .filter(F.col("held").isNull() | (F.col("age") <= F.col("capacity")))
        .select(*entries.columns)
    )


def restore_keyed_buffers(
    saved_buffers: DataFrame, events: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Apply events to saved buffers and return one row per key and stage with the updated `payloads`, oldest first.

    `event_ids` is aligned with `payloads` and is null for restored entries. Eviction is triggered only by a new
    event, so a key without events keeps its saved buffer even if it exceeds the capacity.
    """
    arrivals = (
        _get_retained_events(
            events.select("event_key", "event_id", "payload"),
            max(1, *(stage.capacity for stage in stages)),
        )
        .groupBy("event_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_id", "payload"))).alias(
                "arrived"
            )
        )
        .select("event_key", "arrived", explode_stages(stages))
    )
    restored = F.transform(
        F.coalesce("payloads", F.array()),
        lambda payload: F.struct(
            F.lit(None).cast("long").alias("event_id"), payload.alias("payload")
        ),
    )
    entries = F.when(F.col("arrived").isNull(), restored).otherwise(
        last_entries(F.concat(restored, "arrived"), F.col("capacity"))
    )
    return (
        saved_buffers.filter(F.col("stage").isin([stage.name for stage in stages]))
        .join(arrivals, ["event_key", "stage"], "full")
        .select("event_key", "stage", entries.alias("entries"))
        .select(
            "event_key",
            "stage",
            F.col("entries.payload").alias("payloads"),
            F.col("entries.event_id").alias("event_ids"),
        )
    )


def find_evictions(events: DataFrame, capacity: int) -> DataFrame:
    """Return one row per evicted event, with the event that evicted it and its retention time.

    An event is evicted by the one `capacity` positions later for the same key. To avoid sorting a hot key in one
    task, its events are numbered and split into blocks, each overlapping the first `capacity` events of the next.
    """
    deduplicated = (
        drop_null_keys(events).select("event_key", "event_id", "emitted_ms").distinct()
    )
    numbered = with_running_aggregates(
        deduplicated, ["event_key"], "event_id", {"number": running_count()}
    )
    block_size = max(get_max_group_rows(events.sparkSession), capacity)
    block_id = F.call_function("div", "number", F.lit(block_size))
    is_in_overlap = (F.col("number") % block_size < capacity) & (block_id > 0)
    block_ids = F.when(is_in_overlap, F.array(block_id, block_id - 1)).otherwise(
        F.array(block_id)
    )
    block_window = Window.partitionBy("event_key", "block").orderBy("number")
    return (
        numbered.withColumn("block", F.explode(block_ids))
        .select(
            "event_id",
            "event_key",
            F.lead("event_id", capacity).over(block_window).alias("evicted_by"),
            (
                F.lead("emitted_ms", capacity).over(block_window) - F.col("emitted_ms")
            ).alias("retained_ms"),
        )
        .filter(F.col("evicted_by").isNotNull())
    )


def _get_retained_events(events: DataFrame, capacity: int) -> DataFrame:
    return keep_latest(drop_null_keys(events), ["event_key"], "event_id", capacity)


def _slot(capacity: Column | int) -> Column:
    return (F.least("held", F.lit(capacity)) - F.col("age") + 1).cast("int")
