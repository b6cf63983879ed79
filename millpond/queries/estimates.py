"""Sketch-based approximate queries and models trained on the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.models.downtime import predict_downtime
from millpond.models.failure_detector import score_windows
from millpond.models.regimes import find_regimes
from millpond.models.snapshot_cost import fit_snapshot_cost
from millpond.queries import sql_terms as sql
from millpond.reports import sketches
from millpond.sources.published import read_records
from millpond.sources.tables import read_table, read_tables
from millpond.storage.workspace import new_work_folder, write_table


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a latency sketch per run, then estimate per-run and overall percentiles from the stored sketches."""
    run_sketches = sketches.latency_sketches(read_records(spark, data_dir))
    return sketches.estimate_latency_percentiles(
        write_table(run_sketches, new_work_folder(spark, "latency-sketches"))
    )


def duplicate_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's distinct published event count and duplicate rate with low memory usage."""
    return sketches.estimate_duplicate_rates(read_records(spark, data_dir))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (at least 1% of the keyed job's events) using a memory-efficient approximation."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "keyed_events"), share=0.01
    )


def latency_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster latencies into four regimes, such as steady state, snapshot stalls, recovery and a stale registry."""
    return find_regimes(
        read_records(spark, data_dir), start_centres=[2, 5, 8, 15], max_iterations=50
    )


def snapshot_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of snapshot duration on state size per parallelism level, to plan state budgets."""
    return fit_snapshot_cost(
        *read_tables(spark, data_dir, "snapshot_log", "bench_runs")
    )


SNAPSHOT_COST_FIT_SQL = f"""
with {sql.RUNS}, points as (
    select n, state_bytes / 1048576 as x, completed_ms - started_ms as y from snapshot_log join runs using (run_id)
    where state_bytes is not null and completed_ms >= started_ms
)
select n as parallelism, count(*) as snapshots, if(min(x) < max(x), regr_intercept(y, x), null) as base_ms,
       if(min(x) < max(x), regr_slope(y, x), null) as ms_per_mib,
       if(min(x) < max(x) and min(y) < max(y), regr_r2(y, x), null) as r_squared
from points group by n
"""


def downtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts downtime from the failure cause, region and run settings."""
    failures, runs = read_tables(spark, data_dir, "run_failures", "bench_runs")
    return predict_downtime(
        failures, runs, model_path=new_work_folder(spark, "downtime-model")
    )


def failure_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier that detects failures in five-second windows from output records alone."""
    records = read_records(spark, data_dir)
    failures = read_table(spark, data_dir, "run_failures")
    return score_windows(
        records,
        failures,
        window_ms=5_000,
        model_path=new_work_folder(spark, "failure-detector"),
    )
