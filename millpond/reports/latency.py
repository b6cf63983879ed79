"""Per-run latency reports. `records` always refers to the output of `sources.published.parse_records`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.integers import power_of_two_floor
from millpond.functions.routes import Route
from millpond.operators.emissions import EVENT_KEY_COLUMNS, get_first_emissions
from millpond.operators.percentiles import (
    build_distribution,
    mean,
    median,
    percentile,
    row_count,
    stddev,
)
from millpond.operators.skew import deduplicate_if_skewed, join_lookup
from millpond.plans.runs import get_routable_runs
from millpond.sources.published import count_records
from millpond.storage.workspace import materialize

_ALL_PARTITIONS = -1


def compute_latency_distribution(records: DataFrame, *keys: str) -> DataFrame:
    """Compute the latency_ms distribution over each group's distinct records (see `build_distribution`)."""
    return build_distribution(
        count_records(records, *keys, "latency_ms"),
        keys,
        "latency_ms",
        weight="records",
    )


def summarize_latency(records: DataFrame) -> DataFrame:
    """Compute each run's latency count, min, max, mean, sample standard deviation and exact percentiles."""
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99, "p999_ms": 99.9}
    return (
        compute_latency_distribution(records, "run_id")
        .groupBy("run_id")
        .agg(
            row_count().alias("records"),
            F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"),
            mean("latency_ms").alias("mean_ms"),
            stddev("latency_ms").alias("stddev_ms"),
            *(
                percentile("latency_ms", percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )


def compute_log2_histogram(records: DataFrame) -> DataFrame:
    """Count each run's records in buckets starting at 0, 1, 2, 4, ... ms, with -1 for all negative latencies."""
    latency = F.col("latency_ms")
    bucket = F.when(latency > 0, power_of_two_floor(latency)).otherwise(
        F.greatest(latency, F.lit(-1))
    )
    # Window partitions stay small: a run has at most 65 buckets regardless of its length.
    run_window = Window.partitionBy("run_id")
    cumulative_share = F.sum("records").over(run_window.orderBy("bucket_ms")) / F.sum(
        "records"
    ).over(run_window)
    bucket_counts = count_records(
        records.withColumn("bucket_ms", bucket), "run_id", "bucket_ms"
    )
    return bucket_counts.withColumn("cumulative_share", cumulative_share)


def get_slowest_events_per_run(
    records: DataFrame, emissions: DataFrame, places: int
) -> DataFrame:
    """Return each run's top `places` events by latency, with their attempt count and latest payload."""
    rank_window = Window.partitionBy("run_id").orderBy(F.desc("worst_ms"), "seq")
    slowest = materialize(
        records.groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.max("latency_ms").alias("worst_ms"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    emission_details = (
        join_lookup(
            deduplicate_if_skewed(emissions, "seq", ["run_id"]),
            slowest,
            EVENT_KEY_COLUMNS,
            "left_semi",
        )
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            F.count_distinct("attempt").alias("attempts"),
            F.max_by("payload", "attempt").alias("payload"),
        )
    )
    return slowest.join(emission_details, EVENT_KEY_COLUMNS, "left").select(
        "run_id",
        "place",
        "seq",
        "worst_ms",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "payload",
    )


def compute_partition_medians(records: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Compute each modulo partition's median latency and its `excess_ms` over the run's median."""
    partitioned = join_lookup(
        records, get_routable_runs(bench_runs), ["run_id"]
    ).withColumn("partition_no", Route.MODULO.partition("seq", F.col("parallelism")))
    # Copy each count into a run-level rollup group to compute both medians in one pass.
    counts = count_records(
        partitioned, "run_id", "partition_no", "latency_ms"
    ).withColumn(
        "partition_no", F.explode(F.array("partition_no", F.lit(_ALL_PARTITIONS)))
    )
    medians = materialize(
        build_distribution(
            counts, ["run_id", "partition_no"], "latency_ms", weight="records"
        )
        .groupBy("run_id", "partition_no")
        .agg(row_count().alias("records"), median("latency_ms").alias("median_ms"))
    )
    is_run_level = F.col("partition_no") == _ALL_PARTITIONS
    run_medians = medians.filter(is_run_level).select(
        "run_id", F.col("median_ms").alias("run_median_ms")
    )
    return join_lookup(medians.filter(~is_run_level), run_medians, ["run_id"]).select(
        *medians.columns,
        (F.col("median_ms") - F.col("run_median_ms")).alias("excess_ms"),
    )


def audit_latency(records: DataFrame, emissions: DataFrame) -> DataFrame:
    """Compare reported latencies with the time from an event's first emission to its arrival at the broker.

    That interval is an upper bound on the latency, so a positive excess indicates a stale registry or clock skew.
    """
    excess_ms = F.col("latency_ms") - (F.col("appended_ms") - F.col("emitted_ms"))
    return (
        join_lookup(
            records.distinct(),
            get_first_emissions(emissions),
            EVENT_KEY_COLUMNS,
            "left",
        )
        .groupBy("run_id")
        .agg(
            F.count("emitted_ms").alias("matched"),
            F.count_if(F.col("emitted_ms").isNull()).alias("unmatched"),
            F.count_if(excess_ms > 0).alias("overstated"),
            F.min(excess_ms).alias("min_excess_ms"),
            F.max(excess_ms).alias("max_excess_ms"),
            F.avg(excess_ms).alias("mean_excess_ms"),
        )
    )
