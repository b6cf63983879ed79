import os
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millpond.plans.chain import build_chain
from millpond.queries.sources import rate_limited_replay, stream_sequence_numbering
from millpond.sources.replay import replay_table
from millpond.storage.topics import SinkConfig
from millpond.streaming.flow import StreamingFlow, create_foreach_batch_flow, supervise
from millpond.streaming.keyed_buffers import KeyedBuffers, maintain_keyed_buffers
from millpond.streaming.numbering import assign_stream_sequence_numbers
from tests import brute_force
from tests.awkward_log import PAYLOADS
from tests.support import (
    FileStreamSource,
    to_multiset,
    get_parquet_file_sizes,
    delete_last_commit,
    frame,
    write_log,
)


def collect_batch_sizes(stream, work_dir):
    sizes = []
    create_foreach_batch_flow(
        stream, work_dir, lambda batch_df, _: sizes.append(batch_df.count())
    ).drain()
    return sizes


def collect_buffer_payloads(entries_df, *key_cols):
    """Return the payloads of each non-empty buffer, oldest first."""
    payloads_by_key = defaultdict(list)
    for entry in entries_df.orderBy(F.desc("age")).collect():
        payloads_by_key[tuple(entry[name] for name in key_cols)] += [
            entry.payload
        ] * entry.asDict().get("copies", 1)
    return payloads_by_key


def test_keyed_buffers_resume_from_saved_state_across_capacity_changes(spark, work_dir):
    rng = random.Random(4)
    chains = [
        build_chain([0, 3, 6, 1, 4]),
        build_chain([5, 3, 2, 0, 9]),
        build_chain([0] * 5),
    ]
    expected_state = {
        (stage.name, key): rng.choices(PAYLOADS, k=rng.randrange(9))
        for key in range(20)
        for stage in chains[0]
    }
    saved_state_df = frame(
        spark,
        "saved_key_state",
        [(key, stage, payloads) for (stage, key), payloads in expected_state.items()],
    )

    for run_no, stages in enumerate(chains):
        rows = [
            (n, rng.choice([None, 1, rng.randrange(30)]), f"{run_no}:{n}", 0)
            for n in range(90)
        ]
        buffers = KeyedBuffers(spark, work_dir, stages, saved_state_df)
        # A restart replays the last batch, which the previous run has already applied.
        for batch_no in range(max(run_no - 1, 0), run_no + 1):
            buffers.take(
                frame(
                    spark,
                    "keyed_events",
                    rows if batch_no == run_no else [(999, 1, "", 0)],
                ),
                batch_no,
            )
        expected_state = {
            buffer_key: entries
            for buffer_key, entries in brute_force.build_keyed_buffers(
                rows, stages, expected_state
            ).items()
            if entries
        }
        assert (
            collect_buffer_payloads(buffers.entries(), "stage", "event_key")
            == expected_state
        )


def test_large_keyed_table_never_exceeds_capacity_per_key(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "keyed_events")
    rng = random.Random(5)
    buffers = maintain_keyed_buffers(source.stream, work_dir, capacity=8)
    initial_batch = [
        (n, n % 20_000, rng.randbytes(100).hex(), 0) for n in range(200_000)
    ]
    for batch in (
        initial_batch,
        *(
            [(first_id + n, 7, None, 0) for n in range(8)]
            for first_id in (300_000, 400_000)
        ),
    ):
        previous_files = set(buffers.table.read().inputFiles())
        source.add(batch)
        buffers.flow.drain()
        current_files = set(buffers.table.read().inputFiles())
        assert to_multiset(
            spark.read.parquet(*current_files).groupBy("event_key").count(), "count"
        ) == {(8,): 20_000}
        assert len(previous_files - current_files) == (batch is not initial_batch)


def test_late_keyed_event_evicts_only_a_smaller_id(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "keyed_events")
    buffers = maintain_keyed_buffers(source.stream, work_dir, capacity=2)
    for ids, expected in [([5, 9, 3], [5, 9]), ([9, 1], [5, 9]), ([7], [7, 9])]:
        source.add([*((event_id, 1, None, 0) for event_id in ids), (99, None, None, 0)])
        buffers.flow.drain()
        assert (
            sorted(row.event_id for row in buffers.table.read().collect()) == expected
        )


def test_numbering_resumes_after_crash(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    for _ in range(2):
        for _ in range(3):
            source.add([(message,) for message in PAYLOADS])
        numbered = assign_stream_sequence_numbers(source.stream, work_dir)
        numbered.flow.drain()
        delete_last_commit(numbered.flow.checkpoint)

    rows = numbered.table.read().orderBy("seq").collect()
    assert [row.seq for row in rows] == list(range(6 * len(PAYLOADS)))
    assert [row.batch_no for row in rows] == [0] * 3 * len(PAYLOADS) + [1] * 3 * len(
        PAYLOADS
    )
    assert Counter(row.message for row in rows) == Counter(PAYLOADS * 6)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_up_to_two_messages_are_numbered_in_separate_batches(spark, tmp_path, size):
    numbered_df = stream_sequence_numbering(
        spark, write_log(tmp_path, text_messages=[(None,)] * size)
    )
    assert to_multiset(numbered_df) == Counter((None, n, n) for n in range(size))


def test_rate_limit_delays_rows_without_dropping_any(spark, tmp_path):
    events = [(n // 2, None, PAYLOADS[n // 2], None) for n in range(22)]
    start_time = int(time.time())
    released_rows = rate_limited_replay(
        spark, write_log(tmp_path, keyed_events=events)
    ).collect()

    rows_per_second = Counter(row.released_second for row in released_rows)
    assert Counter(row[:3] for row in released_rows) == Counter(
        event[:3] for event in events
    )
    assert max(rows_per_second.values()) <= 6
    assert start_time <= min(rows_per_second) <= max(rows_per_second) <= time.time()


@pytest.mark.parametrize("files_at_first", [0, 1, 2])
def test_replay_reads_files_added_between_restarts(
    spark, tmp_path, work_dir, files_at_first
):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    for num_new_files in (files_at_first, 1, 1):
        for _ in range(num_new_files):
            path = source.add([("x",)] * 10)
            path.rename(path.with_name(f"odd name 100%{path.name}"))
        assert (
            sum(
                collect_batch_sizes(
                    replay_table(spark, str(tmp_path), "text_messages", work_dir),
                    work_dir,
                )
            )
            == 10 * num_new_files
        )


def test_single_file_table_is_replayed_in_multiple_batches(spark, tmp_path, work_dir):
    data_dir = write_log(tmp_path, text_messages=[("x",)] * 9)
    assert sorted(
        collect_batch_sizes(
            replay_table(spark, data_dir, "text_messages", work_dir), work_dir
        )
    ) == [4, 5]


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    for _ in range(4):
        source.add([("x",)])
    assert collect_batch_sizes(
        replay_table(spark, str(tmp_path), "text_messages", work_dir), work_dir
    ) == [2, 2]
    assert not get_parquet_file_sizes(work_dir)


def test_new_file_with_old_modification_time_is_read(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    source.add([("new",)])
    assert collect_batch_sizes(source.stream, work_dir) == [1]
    os.utime(source.add([("old",)] * 2), (0, 0))
    assert collect_batch_sizes(source.stream, work_dir) == [2]


def test_supervise_restarts_only_failing_flow_up_to_max_restarts(
    spark, tmp_path, work_dir
):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    healthy_run_ids = []
    source.add([("x",)])

    def fail_batch(batch_df, batch_no):
        healthy_run_ids.append(
            {query.runId for query in spark.streams.active if query.name == "healthy"}
        )
        raise RuntimeError("the sink is down")

    healthy_flow = StreamingFlow(
        spark,
        SinkConfig.discard().writer(source.stream).queryName("healthy"),
        f"{work_dir}/healthy",
    )
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        supervise(
            [
                healthy_flow,
                create_foreach_batch_flow(source.stream, work_dir, fail_batch),
            ],
            max_restarts=2,
        )
    assert len(healthy_run_ids) == 3 and len(set.intersection(*healthy_run_ids)) == 1
    assert not spark.streams.active
