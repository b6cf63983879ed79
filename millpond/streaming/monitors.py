"""Live tables that monitor the streams of a running benchmark.

No watermarks are used, so late data is never dropped and instead updates the affected results.
`records_df` is always a stream from `sources.published.parse_records`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.integers import floor_div, round_down
from millpond.operators.emissions import EMISSION_KEY_COLUMNS, EVENT_KEY_COLUMNS
from millpond.operators.intervals import merge_intervals
from millpond.sources.published import LOG_POSITION_COLUMNS
from millpond.storage.bucketed_table import (
    BucketedTable,
    MergeFunction,
    range_bucket_key,
)
from millpond.storage.workspace import cached
from millpond.streaming.copies import SeenOffsetStore
from millpond.streaming.flow import create_foreach_batch_flow, group_by_non_null_keys
from millpond.streaming.live_table import LiveTable, merge_into_table

# Emissions and records are matched within buckets of consecutive seqs (`cell`) and periods of multiple timeouts.
_SEQS_PER_BUCKET = 16
_TIMEOUTS_PER_PERIOD = 64
# Rows in the same range share a table bucket, so each batch of a live run rewrites only a few buckets.
_SEQS_PER_RANGE = 1 << 16
_WINDOWS_PER_RANGE = 1 << 10


def track_first_seen_by_key(events_df: DataFrame, work_dir: str) -> LiveTable:
    """Track the earliest timestamp and its event ID for each key."""
    candidates_df = events_df.select(
        "event_key",
        F.col("emitted_ms").alias("first_seen_ms"),
        F.col("event_id").alias("first_event_id"),
    )
    return merge_into_table(
        candidates_df.dropna(),
        work_dir,
        F.hash("event_key"),
        _make_min_row_merge("event_key"),
    )


def track_first_deliveries(records_df: DataFrame, work_dir: str) -> LiveTable:
    """Track the earliest record for each event, giving an exactly-once view of the output."""
    deliveries_df = records_df.select(
        *EVENT_KEY_COLUMNS, "appended_ms", "log_partition", "log_offset", "latency_ms"
    )
    return merge_into_table(
        deliveries_df,
        work_dir,
        range_bucket_key("seq", _SEQS_PER_RANGE),
        _make_min_row_merge(*EVENT_KEY_COLUMNS),
    )


def track_delivered_seqs(records_df: DataFrame, work_dir: str) -> LiveTable:
    """Track published seqs in a bitmap table, which `reports.delivery.compute_frontier` uses to find gaps."""

    def merge_bitmap_words(words_df: DataFrame) -> DataFrame:
        return words_df.groupBy("run_id", "word_no").agg(F.bit_or("seqs").alias("seqs"))

    bitmap_df = records_df.select(
        "run_id",
        bitsets.word_index("seq").alias("word_no"),
        bitsets.bit_mask("seq").alias("seqs"),
    )
    return merge_into_table(
        bitmap_df,
        work_dir,
        range_bucket_key("word_no", _SEQS_PER_RANGE // bitsets.WORD_BITS),
        merge_bitmap_words,
    )


def track_windowed_latency(
    records_df: DataFrame, work_dir: str, length_ms: int, slide_ms: int
) -> LiveTable:
    """Track record count and latency per run over sliding broker-time windows aligned to multiples of `slide_ms`."""
    if not 0 < slide_ms <= length_ms or length_ms % slide_ms:
        raise ValueError(
            f"a window must be one or more slides long, got {length_ms} ms and a slide of {slide_ms} ms"
        )

    def to_windows(deduplicated_df: DataFrame) -> DataFrame:
        slides_df = deduplicated_df.groupBy(
            "run_id", round_down("appended_ms", slide_ms).alias("slide_start_ms")
        ).agg(
            F.count("*").alias("records"),
            F.sum(F.col("latency_ms").cast("double")).alias("total_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
        starts = F.sequence(
            F.col("slide_start_ms") - (length_ms - slide_ms),
            "slide_start_ms",
            F.lit(slide_ms),
        )
        return slides_df.select(
            "run_id",
            F.explode(starts).alias("window_start_ms"),
            "records",
            "total_ms",
            "max_ms",
        )

    def merge_windows(windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy("run_id", "window_start_ms").agg(
            F.sum("records").alias("records"),
            F.sum("total_ms").alias("total_ms"),
            F.max("max_ms").alias("max_ms"),
        )

    bucket_key = range_bucket_key("window_start_ms", _WINDOWS_PER_RANGE * slide_ms)
    return _upsert_deduplicated_aggregates(
        records_df, work_dir, to_windows, bucket_key, merge_windows
    )


def track_latency_spikes(
    records_df: DataFrame, work_dir: str, slow_ms: int, quiet_ms: int
) -> LiveTable:
    """Sessionize records with latency above `slow_ms` into spikes. A spike ends after `quiet_ms` with no slow record.

    A session window would put all of a run's slow records in one task, and a stale registry makes every record
    in a run slow. Interval merging stays parallel and still lets a late record merge two stored spikes.
    """

    def to_intervals(deduplicated_df: DataFrame) -> DataFrame:
        return deduplicated_df.select(
            "run_id",
            F.col("appended_ms").alias("start_ms"),
            F.col("appended_ms").alias("end_ms"),
            F.lit(1).cast("long").alias("records"),
            F.col("latency_ms").alias("peak_ms"),
        )

    def merge_spikes(intervals_df: DataFrame) -> DataFrame:
        aggregations = {"records": F.sum, "peak_ms": F.max}
        return merge_intervals(
            intervals_df, ["run_id"], "start_ms", "end_ms", quiet_ms - 1, aggregations
        )

    slow_records_df = records_df.filter(F.col("latency_ms") > slow_ms)
    return _upsert_deduplicated_aggregates(
        slow_records_df, work_dir, to_intervals, F.hash("run_id"), merge_spikes
    )


def track_delivery_timeouts(
    emissions_df: DataFrame, records_df: DataFrame, work_dir: str, timeout_ms: int
) -> LiveTable:
    """Track each emission's `transit_ms` to its first record within the timeout; it is `timed_out` until one is seen.

    A stream-stream outer join would require a watermark. Instead, both streams feed one aggregation that collects the
    distinct timestamps of a few adjacent events per period, so its state is bounded regardless of duplicates.
    A record near the start of a period is also assigned to the previous period, which may contain its emission.
    """
    period_ms = _TIMEOUTS_PER_PERIOD * max(timeout_ms, 1)

    def encode_seq_time(time_col: str) -> Column:
        """Encode seq and timestamp as one integer, spacing the seqs in a bucket two periods apart."""
        return F.pmod("seq", F.lit(_SEQS_PER_BUCKET)) * 2 * period_ms + (
            F.col(time_col) - F.col("period") * period_ms
        )

    emitted_df = emissions_df.withColumn(
        "period", floor_div("emitted_ms", period_ms)
    ).select(
        *EVENT_KEY_COLUMNS,
        "period",
        F.struct("seq", "attempt", encode_seq_time("emitted_ms").alias("sent")).alias(
            "emission"
        ),
    )
    periods = F.sequence(
        floor_div(F.col("appended_ms") - timeout_ms, period_ms),
        floor_div("appended_ms", period_ms),
    )
    published_df = records_df.withColumn("period", F.explode(periods)).select(
        *EVENT_KEY_COLUMNS, "period", encode_seq_time("appended_ms").alias("arrival")
    )
    combined_df = emitted_df.unionByName(published_df, allowMissingColumns=True)
    transit_ms = F.array_min(
        F.filter("arrivals", lambda arrival: arrival >= F.col("sent"))
    ) - F.col("sent")
    transit_df = (
        group_by_non_null_keys(
            combined_df.withColumn("cell", floor_div("seq", _SEQS_PER_BUCKET)),
            "run_id",
            "cell",
            "period",
        )
        .agg(
            F.collect_set("emission").alias("emissions"),
            F.collect_set("arrival").alias("arrivals"),
        )
        .select("run_id", "arrivals", F.inline("emissions"))
        .select(*EMISSION_KEY_COLUMNS, transit_ms.alias("transit_ms"))
        .withColumn(
            "transit_ms", F.when(F.col("transit_ms") <= timeout_ms, F.col("transit_ms"))
        )
    )

    def merge_min_transit(df: DataFrame) -> DataFrame:
        return _flag_timeouts(
            df.groupBy(*EMISSION_KEY_COLUMNS).agg(
                F.min("transit_ms").alias("transit_ms")
            )
        )

    return merge_into_table(
        _flag_timeouts(transit_df),
        work_dir,
        range_bucket_key("seq", _SEQS_PER_RANGE),
        merge_min_transit,
    )


def _flag_timeouts(transit_df: DataFrame) -> DataFrame:
    return transit_df.withColumn("timed_out", F.col("transit_ms").isNull())


def _upsert_deduplicated_aggregates(
    records_df: DataFrame,
    work_dir: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    bucket_key: Column,
    merge_fn: MergeFunction,
) -> LiveTable:
    """Deduplicate records within and across batches, apply `aggregate_fn`, and upsert the result."""
    latency_df = records_df.select(*LOG_POSITION_COLUMNS, "appended_ms", "latency_ms")
    seen_offsets = SeenOffsetStore(records_df.sparkSession, f"{work_dir}/seen")
    table = BucketedTable(
        records_df.sparkSession,
        f"{work_dir}/table",
        aggregate_fn(latency_df).schema,
        bucket_key,
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(
            aggregate_fn(seen_offsets.admit(batch_df, batch_no).distinct())
        ) as aggregated_df:
            table.upsert(aggregated_df, merge_fn, batch_no)

    return LiveTable(
        create_foreach_batch_flow(latency_df, work_dir, upsert_batch), table
    )


def _make_min_row_merge(*keys: str) -> MergeFunction:
    """Build a merge function that keeps the minimum row per key, comparing non-key columns from left to right."""

    def keep_min_row(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return (
            df.groupBy(*keys)
            .agg(F.min(F.struct(*value_cols)).alias("smallest"))
            .select(*keys, "smallest.*")
        )

    return keep_min_row
