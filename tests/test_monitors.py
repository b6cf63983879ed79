"""Test monitors with out-of-order input, simulating a crash between each batch's write and its commit."""

from itertools import count

import pytest

from millpond.reports.delivery import compute_frontier
from millpond.sources.published import parse_records
from millpond.streaming import monitors
from tests.support import FileStreamSource, delete_last_commit

OFFSETS = count()


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "topic_records")


def make_record(seq=0, at=0, latency_ms=0):
    return (1, "test", 0, next(OFFSETS), at, f"{seq},{latency_ms / 1e6:.6f}")


def process_batch_and_read(monitor, source, rows):
    source.add(rows)
    monitor.flow.drain()
    delete_last_commit(monitor.flow.checkpoint)
    return monitor.table.read()


def test_late_row_lowers_first_seen_time(spark, tmp_path, work_dir):
    events = FileStreamSource(spark, tmp_path, "keyed_events")
    monitor = monitors.track_first_seen_by_key(events.stream, work_dir)
    assert process_batch_and_read(
        monitor, events, [(5, 1, None, 50), (6, 1, None, None), (7, None, None, 1)]
    ).collect() == [(1, 50, 5)]
    assert process_batch_and_read(
        monitor, events, [(9, 1, None, 20), (8, 1, None, 20)]
    ).collect() == [(1, 20, 8)]


def test_earlier_delivery_replaces_stored_delivery(topic, work_dir):
    monitor = monitors.track_first_deliveries(parse_records(topic.stream), work_dir)
    process_batch_and_read(monitor, topic, [make_record(at=900, latency_ms=9)])
    deliveries_df = process_batch_and_read(
        monitor,
        topic,
        [make_record(at=100, latency_ms=30), make_record(at=100, latency_ms=1)],
    )
    assert deliveries_df.select("appended_ms", "latency_ms").collect() == [(100, 30)]


def test_late_record_splits_or_fills_sequence_gap(topic, work_dir):
    monitor = monitors.track_delivered_seqs(parse_records(topic.stream), work_dir)
    for seqs, expected in [
        ([*range(63), 66], (63, 66, 3, 1)),
        ([64, 66], (63, 66, 2, 2)),
        ([63, 65], (67, 66, 0, 0)),
    ]:
        assert compute_frontier(
            process_batch_and_read(monitor, topic, [make_record(seq) for seq in seqs])
        ).collect() == [(1, *expected)]


def test_windowed_latency_deduplicates_across_batches(topic, work_dir):
    monitor = monitors.track_windowed_latency(
        parse_records(topic.stream), work_dir, length_ms=20, slide_ms=10
    )
    duplicate = make_record(at=10, latency_ms=4)
    process_batch_and_read(monitor, topic, [duplicate, duplicate])
    windows_df = process_batch_and_read(
        monitor, topic, [duplicate, make_record(at=9, latency_ms=2)]
    )
    assert sorted(windows_df.collect()) == [
        (1, -10, 1, 2, 2),
        (1, 0, 2, 6, 4),
        (1, 10, 1, 4, 4),
    ]


def test_late_record_merges_two_latency_spikes(topic, work_dir):
    monitor = monitors.track_latency_spikes(
        parse_records(topic.stream), work_dir, slow_ms=5, quiet_ms=100
    )
    first_batch = [
        make_record(at=0, latency_ms=6),
        make_record(at=50, latency_ms=5),
        make_record(at=100, latency_ms=9),
    ]
    assert sorted(process_batch_and_read(monitor, topic, first_batch).collect()) == [
        (1, 0, 0, 1, 6),
        (1, 100, 100, 1, 9),
    ]
    assert process_batch_and_read(
        monitor, topic, [*first_batch, make_record(at=1, latency_ms=7)]
    ).collect() == [(1, 0, 100, 3, 9)]


def test_emission_and_record_match_in_either_arrival_order(
    spark, tmp_path, topic, work_dir
):
    emissions = FileStreamSource(spark, tmp_path, "source_events")
    monitor = monitors.track_delivery_timeouts(
        emissions.stream, parse_records(topic.stream), work_dir, timeout_ms=10
    )

    def collect_outcomes(df):
        return sorted(df.select("seq", "transit_ms", "timed_out").collect())

    assert (
        collect_outcomes(
            process_batch_and_read(
                monitor,
                topic,
                [make_record(1, at=5), make_record(3, at=6), make_record(3, at=-6)],
            )
        )
        == []
    )
    initial_df = process_batch_and_read(
        monitor, emissions, [(1, seq, 0, None, -5) for seq in (1, 2, 3)]
    )
    assert collect_outcomes(initial_df) == [
        (1, 10, False),
        (2, None, True),
        (3, None, True),
    ]
    updated_df = process_batch_and_read(
        monitor, topic, [make_record(2, at=-5), make_record(1, at=-1)]
    )
    assert collect_outcomes(updated_df) == [
        (1, 4, False),
        (2, 0, False),
        (3, None, True),
    ]
