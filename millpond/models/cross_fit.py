"""Out-of-fold predictions, grouped by run to prevent label leakage between rows of the same run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4


def cross_fit(
    estimator: Estimator, examples: DataFrame, prediction: Column, model_path: str
) -> DataFrame:
    """Add an out-of-fold `estimate` column, and save a model trained on all labelled examples to a new `model_path`.

    `examples` is a materialised DataFrame with run_id, the estimator's input columns and a nullable `label`. Runs are
    assigned to folds by a hash of run_id. `prediction` extracts the estimate from the model's output columns. A fold
    with no training data gets an estimate of 0, and no model is saved if there are no labelled examples.
    """
    fold = F.pmod(F.xxhash64("run_id"), F.lit(FOLDS))
    labelled_df = examples.filter(F.col("label").isNotNull())

    def fit(train_df: DataFrame) -> Model | None:
        return None if train_df.isEmpty() else estimator.copy().fit(train_df)

    def predict_fold(fold_id: int) -> DataFrame:
        model = fit(labelled_df.filter(fold != fold_id))
        holdout_df = examples.filter(fold == fold_id)
        if model is None:
            return holdout_df.withColumn("estimate", F.lit(0.0))
        return model.transform(holdout_df).select(
            *examples.columns, prediction.alias("estimate")
        )

    def save_full_model() -> None:
        if model := fit(labelled_df):
            model.save(model_path)

    with_session = inheritable_thread_target(examples.sparkSession)
    with ThreadPoolExecutor(FOLDS + 1) as pool:
        save_future = pool.submit(with_session(save_full_model))
        fold_futures = [
            pool.submit(with_session(predict_fold), fold_id) for fold_id in range(FOLDS)
        ]
        save_future.result()
        return reduce(
            DataFrame.unionByName, (future.result() for future in fold_futures)
        )
