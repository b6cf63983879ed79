from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millpond.storage import batch_table, bucketed_table, files
from millpond.storage.batch_table import BatchTable
from millpond.storage.bucketed_table import BucketedTable
from millpond.storage.topics import SinkConfig
from millpond.storage.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    write_table,
)
from tests.support import get_parquet_file_sizes

COUNTS_SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def list_part_names(path):
    return sorted(
        part.name for part in Path(path).iterdir() if not part.name.startswith("_")
    )


def test_batch_append_is_idempotent(spark, work_dir):
    table = BatchTable(spark, work_dir, "id bigint")
    assert table.read().count() == 0 and table.last_batch_no() is None
    for batch_no in (-2, 0, 0, -2, 10):
        table.append(spark.range(3), batch_no)
    assert (
        table.read().count(),
        table.read(before=10).count(),
        table.last_batch_no(),
    ) == (9, 6, 10)


def test_failed_batch_commits_no_rows_and_can_be_retried(spark, work_dir):
    table = BatchTable(spark, work_dir, "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), 0
        )
    assert table.read().count() == 0
    table.append(spark.range(100), 0)
    assert table.read().count() == 100


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_buckets(
    spark, work_dir
):
    table, keys = (
        BucketedTable(spark, work_dir, COUNTS_SCHEMA, F.ascii("key"), min_buckets=6),
        "",
    )
    for batch_no, batch in enumerate(["aa", "abcdef", "", "bb"]):
        previous_files = get_parquet_file_sizes(work_dir)
        for _ in range(2):
            table.upsert(
                spark.createDataFrame([(key, 1) for key in batch], COUNTS_SCHEMA),
                add_up,
                batch_no,
            )
        keys += batch
        stored_df = spark.read.parquet(*table.read().inputFiles())
        assert sorted(stored_df.collect()) == [
            (key, keys.count(key)) for key in sorted(set(keys))
        ]
        assert len(get_parquet_file_sizes(work_dir)) - len(previous_files) == len(
            set(batch)
        )
    assert table.read(before=1).collect() == [("a", 2)]


def test_emptied_bucket_stays_empty_and_stale_versions_are_deleted(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(bucketed_table, "RETAINED_VERSIONS", 1)
    table = BucketedTable(spark, work_dir, "id bigint", F.col("id"), min_buckets=3)
    for batch_no, (buckets, id_range) in enumerate(
        [([0, 1, 2], (0, 3)), ([0], (0, 1)), ([0, 1], (0, 1))]
    ):
        table.rewrite(buckets, spark.range(*id_range), batch_no)
    assert sorted(row.id for row in table.read().collect()) == [0, 2]
    assert (
        list_part_names(work_dir) == ["batch_0", "batch_2"]
        and len(get_parquet_file_sizes(work_dir)) == 2
    )


def test_writer_deletes_only_its_own_stale_versions(spark, work_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "RETAINED_VERSIONS", 2)
    BatchTable(spark, work_dir, "id bigint").replace(spark.range(1), 0)
    reopened_table = BatchTable(spark, work_dir, "id bigint")
    for batch_no in (1, 2, 3, 4):
        reopened_table.replace(spark.range(batch_no), batch_no)
    assert list_part_names(work_dir) == ["full_0", "full_3", "full_4"]
    assert reopened_table.read().count() == 4


def test_existing_folder_is_not_overwritten(spark, work_dir):
    write_table(spark.range(3), work_dir)
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), work_dir)
    assert spark.read.parquet(work_dir).count() == 3


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    scratch_files = materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in scratch_files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(unscoped_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_folder_sink_writes_batch_exactly_once_after_partial_failure(spark, work_dir):
    sink = SinkConfig.folder(work_dir)
    rows = spark.range(40, numPartitions=4)
    original_rename = files.rename
    rename_effects = iter([original_rename, original_rename, Mock(side_effect=OSError)])
    with patch.object(
        files, "rename", lambda *paths: next(rename_effects)(*paths)
    ), pytest.raises(OSError):
        sink.send(rows, 0)
    assert spark.read.parquet(work_dir).count() == 10
    for _ in range(2):
        sink.send(rows, 0)
        assert sorted(spark.read.parquet(work_dir).collect()) == rows.collect()
