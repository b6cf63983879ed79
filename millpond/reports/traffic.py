"""Data volume exchanged between partitions when the partitioning strategy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.records import payload_bytes
from millpond.functions.routes import Route
from millpond.operators.skew import join_lookup
from millpond.plans.runs import get_routable_runs
from millpond.storage.workspace import materialize


def compute_exchange_matrix(emissions: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Compute each run's emissions and bytes from each modulo partition to each block partition, including replays."""
    emission_sizes = emissions.select(
        "run_id", "seq", "attempt", payload_bytes().alias("size")
    ).distinct()
    matrix = materialize(
        join_lookup(emission_sizes, get_routable_runs(bench_runs), ["run_id"])
        .groupBy(
            "run_id",
            Route.MODULO.partition("seq", F.col("parallelism")).alias("from_partition"),
            Route.BLOCK.partition("seq", F.col("parallelism")).alias("to_partition"),
        )
        .agg(F.count("*").alias("emissions"), F.sum("size").alias("payload_bytes"))
    )
    run_totals = matrix.groupBy("run_id").agg(F.sum("payload_bytes").alias("run_bytes"))
    byte_share = F.try_divide("payload_bytes", "run_bytes")
    return join_lookup(matrix, run_totals, ["run_id"]).select(
        *matrix.columns, byte_share.alias("byte_share")
    )
