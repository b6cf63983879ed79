"""Approximate statistics from fixed-size sketches, computed in one pass without shuffling the input rows.

Duplicate rows are counted, since deduplicating them would require that shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millpond.operators.keyed_buffers import drop_null_keys

# Gives a rank error of about 0.07 percent, using at most about 100 KB per run.
QUANTILE_SKETCH_K = 4096
# Gives a standard error of about 0.4 percent, using at most 64 KB per run.
DISTINCT_SKETCH_LG_K = 16

# Scanning a large table can take a million tasks, so their sketches are first merged in buckets of this size.
_TASKS_PER_TEAM = 1024


def latency_sketches(records: DataFrame) -> DataFrame:
    """Build one KLL `sketch` of latency_ms per run. Sketches from different loads can be stored together."""
    return (
        _group_by_task_bucket(records, "run_id")
        .agg(F.kll_sketch_agg_bigint("latency_ms", QUANTILE_SKETCH_K).alias("sketch"))
        .groupBy("run_id")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K).alias("sketch"))
    )


def estimate_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate latency percentiles per run and across all runs (`scope` 'all') from `latency_sketches` output."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    return (
        sketches.withColumn(
            "scope", F.explode(F.array(F.col("run_id").cast("string"), F.lit("all")))
        )
        .groupBy("scope")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K).alias("sketch"))
        .select(
            "scope",
            F.kll_sketch_get_n_bigint("sketch").alias("records"),
            *(
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


def estimate_duplicate_rates(records: DataFrame) -> DataFrame:
    """Return each run's row count, HyperLogLog estimate of distinct events, and duplicate rate."""
    distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        _group_by_task_bucket(records, "run_id")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("seq", DISTINCT_SKETCH_LG_K).alias("sketch"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.least(distinct_estimate, F.sum("rows")).alias("distinct_events"),
        )
        .withColumn(
            "duplicate_share", 1 - F.col("distinct_events") / F.col("row_count")
        )
    )


def find_hot_keys(events: DataFrame, share: float) -> DataFrame:
    """Return every key with at least `share` of the keyed rows, and no key with less than half of that.

    The frequent-items sketch is sized to keep its error below a tenth of `share`. The threshold is the midpoint of
    the two bounds, which leaves a margin of a quarter of `share` on either side.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    num_candidates = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {num_candidates})"
    )
    return (
        _group_by_task_bucket(drop_null_keys(events))
        .agg(
            F.expr(f"approx_top_k_accumulate(event_key, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("all"))
        .agg(top_keys.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("event_key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
    )


def _group_by_task_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_TEAM)
    ).groupBy(*keys, "team")
