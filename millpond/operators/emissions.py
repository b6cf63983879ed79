"""Deduplicate emissions into events. An event is keyed by (run_id, seq) and re-emitted by each attempt that replays it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions import bitsets

EVENT_KEY_COLUMNS = ["run_id", "seq"]
EMISSION_KEY_COLUMNS = [*EVENT_KEY_COLUMNS, "attempt"]


def get_first_emissions(emissions: DataFrame) -> DataFrame:
    """Return each event's `emitted_ms` from its lowest attempt, even if a later attempt has an earlier timestamp."""
    return emissions.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.min_by("emitted_ms", "attempt").alias("emitted_ms")
    )


def get_latest_versions(emissions: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per event, with `value_cols` taken from its highest attempt."""
    return emissions.groupBy(*EVENT_KEY_COLUMNS).agg(
        *(F.max_by(name, "attempt").alias(name) for name in value_cols)
    )


def build_seq_bitsets(df: DataFrame, output_col: str) -> DataFrame:
    """Encode the distinct seqs of emissions or records as one bitset per run and `word_no`, in `output_col`."""
    return df.groupBy("run_id", bitsets.word_index("seq").alias("word_no")).agg(
        bitsets.bitset_agg("seq").alias(output_col)
    )


def count_events(df: DataFrame) -> DataFrame:
    """Count the distinct `events` per run."""
    return (
        build_seq_bitsets(df, "seqs")
        .groupBy("run_id")
        .agg(F.sum(F.bit_count("seqs")).alias("events"))
    )
