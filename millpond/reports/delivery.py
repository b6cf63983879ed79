"""Delivery checks for lost, duplicate and out-of-order events. Seqs are compared as bitsets, 64 per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.operators.emissions import build_seq_bitsets
from millpond.operators.intervals import merge_intervals
from millpond.operators.running import running_max, with_running_aggregates
from millpond.operators.skew import deduplicate_if_skewed, join_lookup
from millpond.sources.published import LOG_POSITION_COLUMNS
from millpond.storage.workspace import materialize

_BITMAP_KEYS = ["run_id", "word_no"]


def reconcile_deliveries(emissions: DataFrame, records: DataFrame) -> DataFrame:
    """Count each run's lost, duplicate and phantom (never emitted) events, and classify its delivery guarantee."""
    published_bitsets = (
        records.withColumn("word_no", bitsets.word_index("seq"))
        .groupBy(*_BITMAP_KEYS, "log_partition", bitsets.word_index("log_offset"))
        .agg(
            bitsets.bitset_agg("seq").alias("delivered"),
            F.bit_count(bitsets.bitset_agg("log_offset")).alias("records"),
        )
        .groupBy(*_BITMAP_KEYS)
        .agg(
            F.bit_or("delivered").alias("delivered"), F.sum("records").alias("records")
        )
    )
    joined_bitsets = (
        build_seq_bitsets(emissions, "emitted")
        .join(published_bitsets, _BITMAP_KEYS, "full")
        .fillna(0)
    )
    counts = joined_bitsets.groupBy("run_id").agg(
        F.sum(F.bit_count("emitted")).alias("emitted"),
        F.sum(F.bit_count("delivered")).alias("delivered"),
        F.sum(F.bit_count(bitsets.bitset_difference("emitted", "delivered"))).alias(
            "lost"
        ),
        F.sum(F.bit_count(bitsets.bitset_difference("delivered", "emitted"))).alias(
            "phantom"
        ),
        F.sum(F.col("records") - F.bit_count("delivered")).alias("duplicates"),
    )
    no_loss = F.col("lost") == 0
    no_dups = F.col("duplicates") == 0
    guarantee = (
        F.when(no_loss & no_dups, "exactly_once")
        .when(no_loss, "at_least_once")
        .when(no_dups, "at_most_once")
    )
    return counts.withColumn("guarantee", guarantee.otherwise("none"))


def find_unpublished_ranges(emissions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive seqs that were emitted but never published."""
    lost_bitsets = materialize(
        build_seq_bitsets(emissions, "emitted")
        .join(build_seq_bitsets(records, "delivered"), _BITMAP_KEYS, "left")
        .select(
            *_BITMAP_KEYS,
            bitsets.bitset_difference(
                "emitted", F.coalesce("delivered", F.lit(0))
            ).alias("lost"),
        )
        .filter(F.col("lost") != 0)
    )
    emission_times = deduplicate_if_skewed(
        emissions.select("run_id", "seq", "emitted_ms"), "seq", ["run_id"]
    )
    lost_events = (
        join_lookup(
            emission_times.withColumn("word_no", bitsets.word_index("seq")),
            lost_bitsets,
            _BITMAP_KEYS,
        )
        .filter(bitsets.bitset_contains("lost", "seq"))
        .select("run_id", "seq", F.col("emitted_ms").alias("first_emitted_ms"))
    )
    single_seq_ranges = lost_events.withColumns(
        {"first_seq": F.col("seq"), "last_seq": F.col("seq")}
    )
    ranges = merge_intervals(
        single_seq_ranges,
        ["run_id"],
        "first_seq",
        "last_seq",
        1,
        {"first_emitted_ms": F.min},
    )
    event_count = F.col("last_seq") - F.col("first_seq") + 1
    return ranges.select(
        "run_id",
        "first_seq",
        "last_seq",
        event_count.alias("events"),
        "first_emitted_ms",
    )


def summarize_out_of_order_records(records: DataFrame) -> DataFrame:
    """Count the records that follow a higher seq, and find their maximum lag, per run and log partition."""
    partition_keys = ["run_id", "log_partition"]
    deduplicated = records.select(*LOG_POSITION_COLUMNS, "seq").distinct()
    lag = F.greatest(F.col("high_seq") - F.col("seq"), F.lit(0))
    return (
        with_running_aggregates(
            deduplicated, partition_keys, "log_offset", {"high_seq": running_max("seq")}
        )
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag > 0).alias("behind"),
            F.max(lag).alias("max_lag"),
        )
    )


def check_sequence_continuity(emissions: DataFrame) -> DataFrame:
    """Return each run's `compute_frontier` result for seqs >= 0, `negative_seqs` count and `is_continuous` flag."""
    seq_bitsets = materialize(build_seq_bitsets(emissions, "seqs"))
    negative_count = F.sum(F.when(F.col("word_no") < 0, F.bit_count("seqs"))).alias(
        "negative_seqs"
    )
    return (
        seq_bitsets.groupBy("run_id")
        .agg(negative_count)
        .join(
            compute_frontier(seq_bitsets.filter(F.col("word_no") >= 0)),
            "run_id",
            "left",
        )
        .fillna(0, ["negative_seqs", "frontier_seq", "missing", "holes"])
        .withColumn(
            "is_continuous", (F.col("negative_seqs") == 0) & (F.col("holes") == 0)
        )
    )


def compute_frontier(seq_bitsets: DataFrame) -> DataFrame:
    """Compute each run's first missing seq and gap statistics from the `seqs` column of `build_seq_bitsets`.

    A gap starts at any missing seq whose predecessor is present, treating -1 as present. The open-ended gap after
    the highest seq is excluded from `holes`. Each word carries its highest bit into the next word, which avoids
    sorting the run.
    """
    zero = F.lit(0).cast("long")
    current_word = F.struct("word_no", "seqs", F.shiftleft("seqs", 1).alias("preceded"))
    carry = F.struct(
        F.col("word_no") + 1, zero, F.shiftrightunsigned("seqs", bitsets.WORD_BITS - 1)
    )
    initial_carry = F.struct(zero, zero, F.lit(1).cast("long"))
    schema = "struct<word_no: bigint, seqs: bigint, preceded: bigint>"
    gap_starts = bitsets.bitset_difference("preceded", "seqs")
    first_gap_word = F.min(
        F.when(gap_starts != 0, F.struct("word_no", gap_starts.alias("gaps")))
    )
    last_seq_word = F.max(F.when(F.col("seqs") != 0, F.struct("word_no", "seqs")))
    high_seq = bitsets.highest(last_seq_word["word_no"], last_seq_word["seqs"])
    return (
        seq_bitsets.select(
            "run_id",
            F.inline(
                F.array(
                    *(
                        part.cast(schema)
                        for part in (current_word, carry, initial_carry)
                    )
                )
            ),
        )
        .groupBy(*_BITMAP_KEYS)
        .agg(F.bit_or("seqs").alias("seqs"), F.bit_or("preceded").alias("preceded"))
        .groupBy("run_id")
        .agg(
            bitsets.lowest(first_gap_word["word_no"], first_gap_word["gaps"]).alias(
                "frontier_seq"
            ),
            high_seq.alias("high_seq"),
            (high_seq - F.sum(F.bit_count("seqs")) + 1).alias("missing"),
            (F.sum(F.bit_count(gap_starts)) - 1).alias("holes"),
        )
    )
