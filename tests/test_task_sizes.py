"""Test that larger inputs increase the number of tasks rather than the size of each task."""

import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millpond.functions.routes import Route
from millpond.jobs.ingest import RecordStore
from millpond.jobs.routing import write_partitions
from millpond.reports.snapshots import compare_latency_during_snapshots
from millpond.session import scoped_conf
from millpond.storage.topics import SinkConfig
from millpond.streaming.flow import create_foreach_batch_flow
from tests.support import FileStreamSource, to_multiset, get_parquet_file_sizes, frame


def test_multi_file_batch_limits_files_per_task(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    num_files = 24
    rows_per_task = []
    for _ in range(num_files):
        source.add([("text",)])
    with scoped_conf(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        },
    ):
        create_foreach_batch_flow(
            source.stream,
            work_dir,
            lambda batch_df, _: rows_per_task.extend(
                to_multiset(batch_df, F.spark_partition_id()).values()
            ),
        ).drain()
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert sum(rows_per_task) == num_files and max(rows_per_task) <= 4


def test_large_sink_file_is_splittable_by_row_group(spark, work_dir):
    SinkConfig.folder(work_dir).send(
        spark.range(0, 1_500_000, numPartitions=1).select(F.xxhash64("id")), 0
    )
    (footer,) = map(pq.read_metadata, get_parquet_file_sizes(work_dir))
    assert footer.num_rows == 1_500_000 and footer.num_row_groups >= 3


def test_routed_rows_are_written_before_task_finishes_reading(spark, work_dir):
    def yield_then_wait_for_output(batches):
        yield from batches
        deadline = time.time() + 20
        while not any(Path(work_dir).rglob("*.parquet")):
            if time.time() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    df = spark.range(0, 100_000, numPartitions=1).mapInArrow(
        yield_then_wait_for_output, "id long"
    )
    routed_df = write_partitions(df, work_dir, Route.MODULO, "id", 4)
    assert sorted(routed_df.groupBy("partition_no").count().collect()) == [
        (partition_no, 25_000) for partition_no in range(4)
    ]


def make_large_run(spark, num_records, tasks):
    return spark.range(0, num_records, numPartitions=tasks).selectExpr(
        "1L as run_id",
        "0 as log_partition",
        "id as log_offset",
        "id as appended_ms",
        "id || ',1.0E-6' as value",
    )


def test_large_load_is_split_despite_single_shuffle_partition(spark, work_dir):
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        RecordStore(spark, work_dir).load(make_large_run(spark, 1_200_000, tasks=4))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in get_parquet_file_sizes(work_dir)
    ]
    assert sum(rows_per_file) == 1_200_000 and max(rows_per_file) < 1_000_000


def test_large_run_is_matched_to_snapshots_in_multiple_tasks(spark):
    sc = spark.sparkContext
    snapshots_df = frame(spark, "snapshot_log", [(1, 1, 0, 10, 19, 0, None)]).coalesce(
        1
    )
    sc.setLocalProperty("spark.jobGroup.id", "snapshots")
    try:
        with scoped_conf(
            spark,
            {
                "spark.sql.shuffle.partitions": "1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            comparison_df = compare_latency_during_snapshots(
                make_large_run(spark, 1_200_000, tasks=2), snapshots_df
            )
            assert set(to_multiset(comparison_df, "during_snapshot", "records")) == {
                (True, 10),
                (False, 1_199_990),
            }
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup("snapshots")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        >= 3
    )
