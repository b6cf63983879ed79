"""A registry of first-seen timestamps per key, with a time to live (TTL).

A key's first event registers its timestamp. Later events reuse the entry without refreshing the TTL, and the first
event at or after expiry registers a new one. Each registration depends on the previous one, which a window function
cannot express.

Keys with a bounded number of events are scanned sequentially. Larger keys are never collected into one task: each
timestamp is linked to the one that would succeed it, and the links are resolved by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.operators.running import aggregate_as_of, running_min
from millpond.operators.skew import join_lookup
from millpond.storage.workspace import materialize

# Maximum number of timestamps that one task holds for a key (8 MB).
MAX_SCAN_TIMESTAMPS = 1 << 20
# Capped because each registration copies the array of earlier registrations.
_MAX_SCAN_GENERATIONS = 1 << 12


def register_with_expiry(
    events: DataFrame, ttl_ms: int, max_scan_timestamps: int = MAX_SCAN_TIMESTAMPS
) -> DataFrame:
    """Return the registry entry (`first_seen_ms`, `generation`) of each distinct event with a key and a timestamp."""
    if ttl_ms < 1:
        raise ValueError(f"entries must live for at least 1 ms, got {ttl_ms}")
    events = materialize(
        events.select("event_id", "event_key", "emitted_ms").dropna().distinct()
    )
    entries = _compute_registrations(events, ttl_ms, max_scan_timestamps)
    # Bin the range join by TTL-sized periods: an entry spans at most two, and no two entries of a key start in the same one.
    period = floor_div("first_seen_ms", ttl_ms)
    binned_entries = entries.withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    binned_events = events.withColumn("period", floor_div("emitted_ms", ttl_ms))
    return (
        join_lookup(binned_events, binned_entries, ["event_key", "period"])
        .filter((F.col("emitted_ms") - F.col("first_seen_ms")).between(0, ttl_ms - 1))
        .select("event_id", "event_key", "first_seen_ms", "generation")
    )


def _compute_registrations(
    events: DataFrame, ttl_ms: int, max_scan_timestamps: int
) -> DataFrame:
    timestamps = events.select("event_key", F.col("emitted_ms").alias("first_seen_ms"))
    ttl_periods = F.max("first_seen_ms") / ttl_ms - F.min("first_seen_ms") / ttl_ms
    is_large = (F.count("*") > max_scan_timestamps) | (
        F.least(F.count("*"), ttl_periods) > _MAX_SCAN_GENERATIONS
    )
    large_keys = materialize(
        timestamps.groupBy("event_key")
        .agg(is_large.alias("is_large"))
        .filter("is_large")
    )
    if large_keys.isEmpty():
        return _register_by_scan(timestamps, ttl_ms)
    small_groups = join_lookup(timestamps, large_keys, ["event_key"], "left_anti")
    large_groups = join_lookup(timestamps, large_keys, ["event_key"], "left_semi")
    return _register_by_scan(small_groups, ttl_ms).unionByName(
        _register_by_pointer_jumping(large_groups.distinct(), ttl_ms)
    )


def _register_by_scan(timestamps: DataFrame, ttl_ms: int) -> DataFrame:
    def append_if_expired(entries: Column, timestamp: Column) -> Column:
        has_expired = timestamp >= F.try_add(F.element_at(entries, -1), F.lit(ttl_ms))
        return F.when(has_expired, F.array_append(entries, timestamp)).otherwise(
            entries
        )

    registrations = F.aggregate("times", F.array(F.get("times", 0)), append_if_expired)
    return (
        timestamps.groupBy("event_key")
        .agg(F.sort_array(F.collect_list("first_seen_ms")).alias("times"))
        .select(
            "event_key", F.posexplode(registrations).alias("index", "first_seen_ms")
        )
        .select(
            "event_key",
            "first_seen_ms",
            (F.col("index") + 1).cast("long").alias("generation"),
        )
    )


def _register_by_pointer_jumping(timestamps: DataFrame, ttl_ms: int) -> DataFrame:
    """Resolve registrations by pointer jumping. Each pass doubles the resolved generations and the link stride."""
    entry_keys = ["event_key", "first_seen_ms"]
    expiries = timestamps.withColumn(
        "at", F.try_add("first_seen_ms", F.lit(ttl_ms))
    ).dropna()
    arrivals = timestamps.withColumnRenamed("first_seen_ms", "at")
    links = aggregate_as_of(
        expiries,
        arrivals,
        ["event_key"],
        "at",
        {"next_ms": running_min("at")},
        descending=True,
    )
    links = links.select(*entry_keys, "next_ms").dropna()
    first_seen = F.min("first_seen_ms").alias("first_seen_ms")
    resolved = materialize(
        timestamps.groupBy("event_key").agg(
            first_seen, F.lit(1).cast("long").alias("generation")
        )
    )
    stride = 1
    while True:
        links = materialize(links)
        newly_resolved = materialize(
            resolved.join(links, entry_keys).select(
                "event_key",
                F.col("next_ms").alias("first_seen_ms"),
                (F.col("generation") + stride).alias("generation"),
            )
        )
        if newly_resolved.isEmpty():
            return resolved
        resolved = resolved.unionByName(newly_resolved)
        next_hops = links.toDF("event_key", "via_ms", "next_ms")
        links = join_lookup(
            links.withColumnRenamed("next_ms", "via_ms"),
            next_hops,
            ["event_key", "via_ms"],
        )
        links = links.select(*entry_keys, "next_ms")
        stride *= 2
