"""Model snapshot duration as a linear function of state size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.operators.skew import join_lookup
from millpond.plans.runs import resolve_run_settings
from millpond.reports.snapshots import is_completed

_BYTES_PER_MIB = 1 << 20


def fit_snapshot_cost(snapshot_log: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Fit duration = base_ms + ms_per_mib * size by least squares per parallelism. Undefined results are null."""
    snapshots = snapshot_log.filter(is_completed() & F.col("state_bytes").isNotNull())
    x = F.col("state_bytes") / _BYTES_PER_MIB
    y = F.col("completed_ms") - F.col("started_ms")
    # Comparing min and max is exact, whereas rounding can give constant values a variance slightly above 0.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return (
        join_lookup(
            snapshots,
            resolve_run_settings(bench_runs).select("run_id", "parallelism"),
            ["run_id"],
        )
        .groupBy("parallelism")
        .agg(
            F.count("*").alias("snapshots"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("base_ms"),
            F.when(x_varies, F.regr_slope(y, x)).alias("ms_per_mib"),
            F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
        )
    )
