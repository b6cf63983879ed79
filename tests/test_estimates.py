"""Tests comparing sketches with exact counts, and model predictions with labels from held-out runs."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from millpond.models.downtime import failure_features, predict_downtime
from millpond.models.failure_detector import score_windows, window_features
from millpond.models.regimes import find_regimes
from millpond.queries import estimates
from millpond.reports import sketches
from millpond.sources.published import parse_records, read_records
from millpond.sources.tables import read_table, read_tables
from tests.awkward_log import make_edge_case_log
from tests.support import frame, write_log


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_log(tmp_path_factory.mktemp("awkward"), **make_edge_case_log())


@pytest.fixture(autouse=True)
def small_teams(monkeypatch):
    """Force a two-stage sketch merge even when a test runs only a few tasks."""
    monkeypatch.setattr(sketches, "_TASKS_PER_TEAM", 2)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else f"{data_root}/sf0.1"


def test_approx_percentile_rank_error_is_within_half_percent(spark, data_dir):
    records = (
        read_records(spark, data_dir)
        .select("run_id", "latency_ms")
        .toArrow()
        .to_pandas()
    )
    latencies_by_scope = {
        str(run_id): values for run_id, values in records.groupby("run_id").latency_ms
    } | {"all": records.latency_ms}
    rows = estimates.latency_percentiles_approx(spark, data_dir).collect()
    assert {row.scope: row.records for row in rows} == {
        scope: len(values) for scope, values in latencies_by_scope.items()
    }
    for row in rows:
        for q, estimate in {0.5: row.p50_ms, 0.9: row.p90_ms, 0.99: row.p99_ms}.items():
            assert (latencies_by_scope[row.scope] < estimate).mean() <= q + 0.005
            assert (latencies_by_scope[row.scope] <= estimate).mean() >= q - 0.005


def test_approx_distinct_count_is_within_three_percent(spark, data_dir):
    exact_counts = (
        read_records(spark, data_dir)
        .groupBy("run_id")
        .agg(F.count("*"), F.count_distinct("seq"))
    )
    rows = estimates.duplicate_rate_approx(spark, data_dir).collect()
    for row, (run_id, row_count, distinct_count) in zip(
        sorted(rows), sorted(exact_counts.collect()), strict=True
    ):
        assert (row.run_id, row.row_count) == (run_id, row_count)
        assert (
            abs(row.distinct_events - distinct_count) <= max(0.03 * distinct_count, 2)
            and 1 <= row.distinct_events <= row_count
        )
        assert row.duplicate_share == 1 - row.distinct_events / row_count


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    n, total = F.col("id"), 200_000
    key = (
        F.when(n % 100 == 0, -1)
        .when(n % 250 == 1, -2)
        .when(n % 10 > 6, -3)
        .otherwise(n)
    )
    events = spark.range(total + 500).select(F.when(n < total, key).alias("event_key"))
    hot_keys = sorted(sketches.find_hot_keys(events, share=0.01).collect())
    assert [(row.event_key, row.total_rows) for row in hot_keys] == [
        (-3, total),
        (-1, total),
    ]
    assert [row.estimated_rows for row in hot_keys] == pytest.approx(
        [0.3 * total, 0.01 * total], abs=0.005 * total
    )


@pytest.mark.parametrize("max_iterations", [1, 50])
def test_regimes_match_k_means_on_individual_records(spark, max_iterations):
    rng = random.Random(4)
    latencies = [-5, 0, *(int(rng.lognormvariate(4, 1.5)) for _ in range(300))]
    rows = [
        (n % 3, "test", 0, n, 0, f"1,{ms / 1e6:.6f}") for n, ms in enumerate(latencies)
    ]
    centroids, clusters = [2, 5, 8, 30], None
    for _ in range(max_iterations):
        previous_clusters, clusters = clusters, defaultdict(
            list, {regime: [] for regime in range(4)}
        )
        for ms in latencies:
            clusters[
                np.argmin(
                    [abs(math.log1p(max(ms, 0)) - centroid) for centroid in centroids]
                )
            ].append(ms)
        centroids = [
            fmean(np.log1p(np.maximum(ms, 0))) if ms else centroids[regime]
            for regime, ms in clusters.items()
        ]
        if clusters == previous_clusters:
            break

    records = parse_records(frame(spark, "topic_records", rows + rows[:40]))
    regimes = sorted(find_regimes(records, [2, 5, 8, 30], max_iterations).collect())
    assert [row.centre for row in regimes] == pytest.approx(centroids)
    expected = [
        (len(ms), min(ms, default=None), max(ms, default=None))
        for ms in clusters.values()
    ]
    assert [(row.records, row.min_ms, row.max_ms) for row in regimes] == expected


def test_downtime_model_beats_median_baseline(spark, data_root, work_dir):
    failures, runs = read_tables(
        spark, f"{data_root}/sf0.01", "run_failures", "bench_runs"
    )
    labelled = predict_downtime(failures, runs, work_dir).dropna().toPandas()
    mae = (labelled.predicted_ms - labelled.downtime_ms).abs().mean()
    assert (
        mae <= 0.8 * (labelled.downtime_ms.median() - labelled.downtime_ms).abs().mean()
    )
    assert (
        PipelineModel.load(work_dir)
        .transform(failure_features(failures, runs))
        .first()
        .prediction
        > 0
    )


def test_downtime_predictions_have_no_label_leakage_within_run(
    spark, awkward, work_dir
):
    failures, runs = read_tables(spark, awkward, "run_failures", "bench_runs")
    perturbed_failures = failures.withColumn(
        "restored_ms",
        F.col("restored_ms") + (F.col("run_id") == 1).cast("long") * 10**6,
    )
    before, after = (
        predict_downtime(df, runs, f"{work_dir}/{n}").orderBy("failure_id").toPandas()
        for n, df in enumerate([failures, perturbed_failures])
    )
    assert (
        len(before) == failures.count()
        and np.isfinite(before.predicted_ms).all()
        and before.predicted_ms.min() >= 0
    )
    unchanged = np.isclose(before.predicted_ms, after.predicted_ms)
    assert unchanged[before.run_id == 1].all() and not unchanged.all()


def test_failure_detector_meets_auc_threshold(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.01"
    records = read_records(spark, data_dir)
    failures = read_table(spark, data_dir, "run_failures")
    windows = score_windows(records, failures, 5_000, work_dir).toPandas()
    margins = np.subtract.outer(
        *(
            windows.score[windows.has_failure == label].to_numpy()
            for label in (True, False)
        )
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.85
    assert (
        0
        <= PipelineModel.load(work_dir)
        .transform(window_features(records, 5_000))
        .first()
        .prediction
        <= 1
    )


def test_every_window_with_records_is_labelled_and_scored(spark, awkward):
    failure_windows = {
        (row.run_id, row.failed_ms // 5000)
        for row in read_table(spark, awkward, "run_failures").collect()
    }
    nonempty_windows = {
        (row.run_id, row.appended_ms // 5000)
        for row in read_records(spark, awkward).collect()
    }
    windows = estimates.failure_detector(spark, awkward).collect()
    assert Counter(row[:3] for row in windows) == Counter(
        (run_id, n * 5000, (run_id, n) in failure_windows)
        for run_id, n in nonempty_windows
    )
    assert all(0 <= row.score <= 1 for row in windows)


def test_models_handle_minimal_training_data(spark, tmp_path):
    failures = [(1, 1, 0, 100, 100, None, None), (2, 2, 0, 100, None, 0, "lost")]
    records = [(run_id, "test", 0, 0, 0, "0,0.0") for run_id in (1, 3)]
    data_dir = write_log(tmp_path, run_failures=failures, topic_records=records)
    assert [
        row.predicted_ms for row in estimates.downtime_model(spark, data_dir).collect()
    ] == [0, 0]
    assert [
        0 <= row.score <= 1
        for row in estimates.failure_detector(spark, data_dir).collect()
    ] == [True, True]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (estimates.latency_percentiles_approx, []),
        (estimates.duplicate_rate_approx, []),
        (estimates.hot_keys_approx, []),
        (estimates.downtime_model, []),
        (estimates.failure_detector, []),
        (
            estimates.latency_regimes,
            [
                (n, centroid, 0, None, None)
                for n, centroid in enumerate([2, 5, 8, 15], 1)
            ],
        ),
    ],
)
def test_queries_handle_empty_log(spark, tmp_path, query, expected):
    assert sorted(query(spark, write_log(tmp_path)).collect()) == expected
