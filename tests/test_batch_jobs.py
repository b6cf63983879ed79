"""Tests for batch job output and idempotency."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from millpond.functions.routes import Route
from millpond.jobs.backfill import backfill_records
from millpond.jobs.buffer_loads import KeyedBufferStore
from millpond.jobs.ingest import RecordStore
from millpond.jobs.routing import write_partitions
from millpond.queries import budgets
from millpond.queries.routing import route_key_hash
from millpond.storage import files
from tests.awkward_log import MALFORMED_VALUES
from tests.support import to_multiset, get_parquet_file_sizes, frame, write_log


def test_writes_one_directory_per_partition(spark, work_dir):
    write_partitions(spark.range(-3, 9), work_dir, Route.BLOCK, "id", partitions=3)
    ids_by_partition = [
        sorted(
            row.id
            for row in spark.read.parquet(f"{work_dir}/partition_no={n}").collect()
        )
        for n in range(3)
    ]
    assert ids_by_partition == [[0, 1, 2], [3, 4, 5], [-3, -2, -1, 6, 7, 8]]


def test_rows_with_same_key_share_partition(spark, tmp_path):
    events = [
        (n, None if n % 50 == 0 else n % 201 - 100, None, None) for n in range(600)
    ] * 2
    assignments = route_key_hash(
        spark, write_log(tmp_path, keyed_events=events)
    ).collect()
    counts_by_key = Counter(key for _, key, _, _ in events if key is not None)
    assert sorted((row.event_key, row.row_count) for row in assignments) == sorted(
        counts_by_key.items()
    )
    assert {row.partition_no for row in assignments} == {0, 1, 2, 3}


def test_writes_one_directory_per_topic_for_edge_case_names(spark, work_dir):
    topics = ["plain", "", "../up", "x" * 400, None]
    runs = [
        (run_id, topic, *[None] * 5, datetime(2024, 1, 1))
        for run_id, topic in enumerate(topics)
    ]
    emissions = [(run_id, 0, 0, None, 0) for run_id in range(len(topics) + 1)]
    records = backfill_records(
        frame(spark, "source_events", emissions),
        frame(spark, "bench_runs", runs),
        work_dir,
    )
    assert [row.topic for row in records.orderBy("run_id").collect()] == [
        *topics[:-1],
        "test",
        "test",
    ]
    assert sum(path.is_dir() for path in Path(work_dir).iterdir()) == len(topics)


def test_runs_with_invalid_settings_are_quarantined_with_reason(
    spark, tmp_path, work_dir
):
    settings = [(5, None, 2), (-5, None, 2), (5, "1,2", 2), (5, None, 0)]
    runs = [
        (run_id, None, None, None, *run_settings, datetime(2024, 1, 1))
        for run_id, run_settings in enumerate(settings)
    ]
    data_dir = write_log(
        tmp_path,
        bench_runs=runs,
        source_events=[(run_id, 0, 0, None, 0) for run_id in range(5)],
    )
    with patch.object(budgets, "new_work_folder", return_value=work_dir):
        assert to_multiset(
            budgets.configured_runs_job(spark, data_dir), "run_id", "kept", "padding"
        ) == {(0, 1, 1023): 5}
    assert sorted(
        spark.read.parquet(work_dir).select("run_id", "reason").collect()
    ) == [
        (1, "negative statesize"),
        (2, "fewer than five ratios"),
        (3, "parallelism below 1"),
        (4, "run is not listed"),
    ]


def test_reloading_records_appends_only_new_offsets(spark, work_dir):
    rows = [
        (n % 2, "test", 0, n, 0, value)
        for n, value in enumerate(["1,0.5", "1,0.5", *MALFORMED_VALUES, "2,1.0E-6"])
    ]
    store = RecordStore(spark, work_dir)
    store.load(frame(spark, "topic_records", rows[:5] * 2))
    store.load(frame(spark, "topic_records", rows))

    assert to_multiset(store.records(), "seq", "latency_ms") == {
        (1, 500_000): 2,
        (2, 1): 1,
    }
    expected = Counter(
        (value, "malformed" if value else "missing") for value in MALFORMED_VALUES
    )
    assert to_multiset(store.quarantined(), "value", "status") == expected
    assert Path(work_dir, "records", "run_id=1").is_dir()


def test_loads_resume_after_crash_between_table_and_ledger_writes(spark, work_dir):
    loads = {-1: [4, 5, 6], 0: [1, 7], 3: [2]}
    rows = [
        (event_id, 1, "x", 10 * load_no)
        for load_no, ids in loads.items()
        for event_id in ids
    ]
    events = frame(spark, "keyed_events", rows * 2)
    original_rename = files.rename

    def fail_on_second_ledger_entry(session, path, new_path):
        if new_path.endswith("ledger/added_0"):
            raise OSError
        original_rename(session, path, new_path)

    with patch.object(files, "rename", fail_on_second_ledger_entry), pytest.raises(
        OSError
    ):
        KeyedBufferStore(spark, work_dir, capacity=2).catch_up(events, period_ms=10)
    buffers = KeyedBufferStore(spark, work_dir, capacity=2)
    buffers.catch_up(events, period_ms=10)
    buffers.apply_load(events.filter("emitted_ms = 0"), load_no=0)

    assert sorted(buffers.ledger().collect()) == [
        (-1, 3, 2, 0, 2),
        (0, 2, 1, 1, 2),
        (3, 1, 0, 0, 2),
    ]
    assert sorted(buffers.read().collect()) == [(1, 6, "x"), (1, 7, "x")]


def test_single_key_load_rewrites_one_bucket(spark, work_dir):
    buffers = KeyedBufferStore(spark, work_dir, capacity=2)
    buffers.apply_load(
        frame(spark, "keyed_events", [(n, n % 100, "x", 0) for n in range(300)]),
        load_no=0,
    )
    files_before = get_parquet_file_sizes(f"{work_dir}/table")
    buffers.apply_load(
        frame(spark, "keyed_events", [(300, 7, "x", 0), (7, 7, "x", 0)]), load_no=1
    )

    assert len(get_parquet_file_sizes(f"{work_dir}/table")) == len(files_before) + 1
    assert sorted(buffers.ledger().collect()) == [
        (0, 300, 200, 0, 200),
        (1, 2, 1, 1, 200),
    ]
    assert buffers.read().count() == 200
