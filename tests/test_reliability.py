"""Test failure and source reports against expected values computed by hand or row by row."""

import random

from millpond.reports.delivery import check_sequence_continuity
from millpond.reports.reliability import (
    recommend_snapshot_intervals,
    compute_availability,
    count_divergent_replays,
)
from millpond.reports.rollback import compute_rollback_costs
from tests.awkward_log import PAYLOADS
from tests.support import frame

# Three runs from 0 to 1000 ms. The first resumes as attempt 2 at 300 ms.
EMISSIONS = [
    *((run_id, 0, 0, "x", 0) for run_id in (1, 2, 3)),
    *((1, seq, 2, "y", emitted_ms) for seq, emitted_ms in ((0, 300), (1, 1000))),
    *((run_id, 1, 0, "x", 1000) for run_id in (2, 3)),
]


def test_open_ended_failure_lasts_until_later_attempt_emits(spark):
    failures = [
        (1, 1, 0, 100, None),
        (2, 1, 0, 150, 200),
        (3, 1, 2, 700, 750),
        (4, 2, 0, 900, None),
        (5, 9, 0, 0, 5),
    ]
    failures_df = frame(
        spark, "run_failures", [(*failure, None, None) for failure in failures]
    )
    assert sorted(
        compute_availability(
            frame(spark, "source_events", EMISSIONS), failures_df
        ).collect()
    ) == [
        (1, 1000, 2, 250, 200, 0.75, 1),
        (2, 1000, 1, 100, 100, 0.9, 1),
        (3, 1000, 0, 0, None, 1.0, 0),
    ]


def test_runs_without_failures_or_snapshots_have_null_recommendation(spark):
    snapshots = [
        (snapshot_id, run_id, 0, start_ms, start_ms + 5, None, None)
        for snapshot_id, (run_id, start_ms) in enumerate([(1, 0), (1, 400), (2, 0)])
    ]
    recommendations_df = recommend_snapshot_intervals(
        frame(spark, "source_events", EMISSIONS),
        frame(spark, "snapshot_log", snapshots),
        frame(
            spark,
            "run_failures",
            [(failure_id, 1, 0, 100, None, None, None) for failure_id in (1, 2)],
        ),
    )
    assert sorted(recommendations_df.collect()) == [
        (1, 5, 1000, 400, 100),
        (2, 5, None, None, None),
        (3, None, None, None, None),
    ]


def test_source_with_negative_seqs_or_gaps_is_not_continuous(spark):
    seqs_by_run = {1: range(70), 2: range(-5, 3), 3: [-200, -1, -1], 4: [1, 2, 5]}
    emissions_df = frame(
        spark,
        "source_events",
        [
            (run_id, seq, 0, None, 0)
            for run_id in seqs_by_run
            for seq in seqs_by_run[run_id]
        ],
    )
    assert sorted(check_sequence_continuity(emissions_df).collect()) == [
        (1, 0, 70, 69, 0, 0, True),
        (2, 5, 3, 2, 0, 0, False),
        (3, 2, 0, None, 0, 0, False),
        (4, 0, 0, 5, 3, 2, False),
    ]


def test_replay_diverges_on_changed_payload_or_earlier_timestamp(spark):
    emissions_df = frame(
        spark, "source_events", [*EMISSIONS, (2, 1, 1, "x", 999), (3, 1, 0, "x", 1000)]
    )
    assert sorted(count_divergent_replays(emissions_df).collect()) == [
        (1, 2, 1, 1, 0),
        (2, 2, 1, 0, 1),
        (3, 2, 0, 0, 0),
    ]


def test_overlapping_rollbacks_count_highest_attempt_per_seq_within_interval(
    spark, small_tasks
):
    rng = random.Random(1)
    emissions = [
        (1, seq, attempt_no, rng.choice(PAYLOADS), rng.randrange(40))
        for seq in range(30)
        for attempt_no in range(seq % 6)
    ]
    # Give each failure its own region so that intervals can nest and overlap arbitrarily.
    intervals = {
        region_no: sorted(rng.choices(range(-2, 42), k=2)) for region_no in range(40)
    }
    costs = compute_rollback_costs(
        frame(
            spark,
            "run_failures",
            [
                (region_no, 1, 0, end, None, region_no, None)
                for region_no, (_, end) in intervals.items()
            ],
        ),
        frame(
            spark,
            "snapshot_log",
            [
                (region_no, 1, region_no, start, start, 7, None)
                for region_no, (start, _) in intervals.items()
            ],
        ),
        frame(spark, "source_events", emissions * 2),
    ).collect()

    assert sorted(cost.failure_id for cost in costs) == list(intervals)
    for cost in costs:
        start, end = intervals[cost.failure_id]
        replayed_payloads = {
            seq: payload or ""
            for _, seq, _, payload, emitted_ms in emissions
            if start <= emitted_ms <= end
        }
        assert cost[3:] == (
            cost.failure_id,
            7,
            end - start,
            len(replayed_payloads),
            len("".join(replayed_payloads.values()).encode()),
        )
