"""Tests comparing batch buffer retention with a reference that processes one event at a time."""

import random

import pytest

from millpond.operators.keyed_buffers import (
    find_evictions,
    build_keyed_stage_buffers,
    restore_keyed_buffers,
)
from millpond.plans.chain import build_chain
from tests import brute_force
from tests.awkward_log import PAYLOADS
from tests.support import to_multiset, frame


def make_emissions_with_replays(seqs_by_run):
    rng = random.Random(5)
    rows = [
        (run_id, seq, attempt, rng.choice(PAYLOADS), 0)
        for run_id, seqs in seqs_by_run.items()
        for seq in seqs
        for attempt in rng.sample(range(3), rng.choice([1, 2]))
    ]
    return rows + rng.choices(rows, k=20)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "capacities", [[0, 1, 8, 8, 30], [0, 8, 1001, 1100, 5000], [0] * 5]
)
def test_keyed_stage_buffers_match_brute_force_reference(spark, capacities):
    rng = random.Random(5)
    events = [
        (n, rng.choice([1] * 9 + [None, -n % 20]), rng.choice(PAYLOADS), None)
        for n in range(-200, 1300)
    ]
    buffers = build_keyed_stage_buffers(
        frame(spark, "keyed_events", events + events[-50:]), build_chain(capacities)
    )
    columns = ["stage", "event_key", "slot", "event_id", "payload"]
    assert to_multiset(buffers, *columns) == brute_force.build_keyed_buffer_rows(
        events, build_chain(capacities)
    )


def test_restored_keyed_buffer_is_trimmed_only_on_new_event(spark):
    saved_state = [
        (1, "stateful1", ["a", None, "c"]),
        (2, "stateful1", ["a", "b", "c"]),
        (3, "stateful1", None),
    ]
    events = [
        (7, 2, None, 0),
        (7, 2, None, 0),
        (8, 3, "x", 0),
        (9, 4, "y", 0),
        (10, None, "z", 0),
    ]
    stages = build_chain([2] * 5)[:1]
    buffers = restore_keyed_buffers(
        frame(spark, "saved_key_state", saved_state),
        frame(spark, "keyed_events", events),
        stages,
    )
    assert sorted(buffers.drop("stage").collect()) == [
        (1, ["a", None, "c"], [None, None, None]),
        (2, ["c", None], [None, 7]),
        (3, ["x"], [8]),
        (4, ["y"], [9]),
    ]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("capacity", [0, 3, 20])
def test_event_is_evicted_by_later_event_with_same_key(spark, capacity):
    ids = list(range(0, 150, 3))
    events = [*((n, 1, None, 1000 - n) for n in ids * 2), (1, None, None, 0)]
    expected = [
        (evicted_id, 1, evicting_id, evicted_id - evicting_id)
        for evicted_id, evicting_id in zip(ids, ids[capacity:])
    ]
    assert (
        sorted(find_evictions(frame(spark, "keyed_events", events), capacity).collect())
        == expected
    )
