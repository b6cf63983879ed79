"""Predict failure downtime: the time to detect the cause plus the time to restore the failed region's state."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.models.cross_fit import cross_fit
from millpond.operators.skew import join_lookup
from millpond.plans.runs import resolve_run_settings, compute_stage_budgets
from millpond.storage.workspace import materialize

_CAUSE_SLOTS = 256
_NUMERIC_FEATURES = ["region_units", "region_stages", "partitions"]


def failure_features(run_failures: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Build the features for each failure. Runs that are unlisted or have invalid settings are treated as stateless."""
    regions = (
        compute_stage_budgets(bench_runs)
        .groupBy("run_id", "region_no")
        .agg(F.sum("units").alias("units"), F.count("*").alias("stages"))
    )
    runs = resolve_run_settings(bench_runs).select("run_id", "parallelism")
    failures = join_lookup(
        run_failures.fillna(0, ["region_no"]), regions, ["run_id", "region_no"], "left"
    )
    # The first line names the cause; any further lines are its stack trace.
    cause = F.regexp_extract(
        F.lower(F.coalesce("cause", F.lit(""))), r"(?U)\S(.*\S)?", 0
    )
    return join_lookup(failures, runs, ["run_id"], "left").select(
        "failure_id",
        "run_id",
        (F.col("restored_ms") - F.col("failed_ms")).alias("downtime_ms"),
        cause.alias("cause"),
        F.coalesce("units", F.lit(0)).cast("double").alias("region_units"),
        F.coalesce("stages", F.lit(0)).cast("double").alias("region_stages"),
        F.log(F.greatest("parallelism", F.lit(1))).alias("partitions"),
    )


def predict_downtime(
    run_failures: DataFrame, bench_runs: DataFrame, model_path: str
) -> DataFrame:
    """Return `predicted_ms` for each failure, using a model trained on the other runs.

    The saved model expects the output of `failure_features`.
    """
    examples = materialize(
        failure_features(run_failures, bench_runs).withColumn(
            "label", F.col("downtime_ms")
        )
    )
    pipeline_stages = [
        FeatureHasher(
            inputCols=["cause"], outputCol="cause_slots", numFeatures=_CAUSE_SLOTS
        ),
        VectorAssembler(
            inputCols=["cause_slots", *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=10.0),
    ]
    predictions = cross_fit(
        Pipeline(stages=pipeline_stages),
        examples,
        F.greatest("prediction", F.lit(0.0)),
        model_path,
    )
    return predictions.select(
        "failure_id", "run_id", "downtime_ms", F.col("estimate").alias("predicted_ms")
    )
