"""Detect failures from a run's output alone: an output gap followed by replayed seqs with high latency."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.integers import floor_div, round_down
from millpond.models.cross_fit import cross_fit
from millpond.storage.workspace import materialize

_WINDOW = ["run_id", "window_start_ms"]
# Each window is split into this many ticks, with one bit per tick marking whether it had output.
_TICKS_PER_WINDOW = 50


def window_features(records: DataFrame, window_ms: int) -> DataFrame:
    """Build the features for each run and non-empty window, from that window and the two adjacent ones.

    The features use only minima, maxima and bitsets, so duplicates have no effect and no deduplication shuffle is needed.
    """
    tick = floor_div(
        F.pmod("appended_ms", F.lit(window_ms)) * _TICKS_PER_WINDOW, window_ms
    )
    windows = materialize(
        records.groupBy(
            "run_id", round_down("appended_ms", window_ms).alias("window_start_ms")
        ).agg(
            bitsets.bitset_agg(tick).alias("ticks"),
            F.min("appended_ms").alias("first_ms"),
            F.max("appended_ms").alias("last_ms"),
            F.min("seq").alias("low_seq"),
            F.max("seq").alias("high_seq"),
            F.min("latency_ms").alias("fastest_ms"),
            F.max("latency_ms").alias("slowest_ms"),
        )
    )

    def shift_windows(prefix: str, shift_ms: int) -> DataFrame:
        metric_cols = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in windows.columns
            if name not in _WINDOW
        )
        return windows.select(
            "run_id",
            (F.col("window_start_ms") - shift_ms).alias("window_start_ms"),
            *metric_cols,
        )

    start_ms = F.col("window_start_ms")
    features = {
        "busy_ticks": F.bit_count("ticks"),
        "silent_ticks": _longest_gap("ticks"),
        "silence_before_ms": F.col("first_ms")
        - F.coalesce("previous_last_ms", start_ms - window_ms),
        "silence_after_ms": F.coalesce("next_first_ms", start_ms + 2 * window_ms)
        - F.col("last_ms"),
        "silence_to_end_ms": start_ms + window_ms - F.col("last_ms"),
        "latency_spread_ms": F.col("slowest_ms") - F.col("fastest_ms"),
        "next_latency_spread_ms": F.coalesce(
            F.col("next_slowest_ms") - F.col("fastest_ms"), F.lit(-1)
        ),
        "rewind_before": F.coalesce(
            F.col("previous_high_seq") - F.col("low_seq"), F.lit(-1)
        ),
        "rewind_after": F.coalesce(
            F.col("high_seq") - F.col("next_low_seq"), F.lit(-1)
        ),
    }
    return (
        windows.join(shift_windows("previous", -window_ms), _WINDOW, "left")
        .join(shift_windows("next", window_ms), _WINDOW, "left")
        .select(
            *_WINDOW,
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )


def score_windows(
    records: DataFrame, run_failures: DataFrame, window_ms: int, model_path: str
) -> DataFrame:
    """Return each window's `has_failure` label and a `score` in [0, 1] from a model trained on the other runs.

    The saved model expects the output of `window_features`, and its `prediction` is the score: a random forest
    regressor trained on binary labels averages the failure rates of its leaves.
    """
    features = window_features(records, window_ms)
    failure_windows = run_failures.select(
        "run_id", round_down("failed_ms", window_ms).alias("window_start_ms")
    ).distinct()
    labelled = features.join(
        failure_windows.withColumn("label", F.lit(1.0)), _WINDOW, "left"
    )
    examples = materialize(labelled.fillna(0.0, ["label"]))
    pipeline_stages = [
        VectorAssembler(
            inputCols=features.drop(*_WINDOW).columns, outputCol="features"
        ),
        RandomForestRegressor(numTrees=16, maxDepth=5, minInstancesPerNode=2, seed=1),
    ]
    scored = cross_fit(
        Pipeline(stages=pipeline_stages), examples, F.col("prediction"), model_path
    )
    return scored.select(
        *_WINDOW,
        (F.col("label") == 1).alias("has_failure"),
        F.col("estimate").alias("score"),
    )


def _longest_gap(bitset_col: str) -> Column:
    """Return the length of the longest run of unset bits below the highest set bit."""
    return F.array_max(F.transform(F.split(F.bin(bitset_col), "1"), F.length))
