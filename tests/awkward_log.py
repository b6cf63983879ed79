"""Synthetic log data covering edge cases: duplicates, nulls, ties, malformed strings and extreme values."""

import random
from datetime import datetime

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
START_MS = 1_704_067_200_000
DAY_MS = 86_400_000

PAYLOADS = [
    None,
    "",
    " padded ",
    "UPPER",
    "zwölf 🛰",
    "nul\0\0",
    "two\nlines",
    "x" * 300,
    *"abcdefgh",
]

# Synthetic record values, deliberately malformed for testing.
MALFORMED_VALUES = [
    *(
        None,
        "",
        "7",
        "7,",
        ",0.1",
        "7,1",
        "7,NaN",
        " 7,0.1",
        "7,0.1 ",
        "7,0.1\n",
        "7,1.0e-5",
        "7,1.0E7",
        "7,1.0E-10",
    ),
    *("-7,0.1", "١٢,0.1", "1234567890123456789,0.1", "7,12345678.0", "7,0.1,0.2"),
]


def make_edge_case_log():
    """Return rows keyed by table name. Run 1 overflows every buffer, and run 99 is missing from `bench_runs`."""
    rng = random.Random(7)
    emissions = _make_emissions(rng)
    tables = {
        "source_events": emissions,
        "registry_entries": _make_registry_entries(),
        "topic_records": _records(rng, emissions),
        "keyed_events": _make_keyed_events(rng),
        "text_messages": [(message,) for message in (*PAYLOADS, 'a,"b"', "é", "é")],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        rng.shuffle(rows)
    return {
        **tables,
        "bench_runs": _make_runs(),
        "snapshot_log": _make_snapshots(rng),
        "run_failures": _make_failures(rng),
        "saved_key_state": _make_saved_buffers(
            rng, [(key,) for key in (1, 2, 3, 777)], [0, 3, 16, 40]
        ),
        "saved_partition_state": [
            (run_id, stage, partition_no, payloads)
            for run_id, partition_no, stage, payloads in _make_saved_buffers(
                rng,
                [
                    (run_id, partition_no)
                    for run_id in (1, 2, 4, 50)
                    for partition_no in range(-1, 5)
                ],
                [0, 9, 1024, 1025, 2048, 3100],
            )
        ],
    }


def _make_runs():
    submitted_at = datetime(2024, 1, 1, 0, 0, 0, 500)
    run_configs = [
        ("main", 0, 100, 10, "10,20,30,20,20", 4),
        (None, 1, None, 10, None, None),
        ("", 2, 0, 10, " 29 , 0.5,0,100,250,junk", 3),
        ("a/b c=d", 2, -1, 100, "29,57,58,1,0", 7),
        (
            "__HIVE_DEFAULT_PARTITION__",
            3,
            MAX_LONG,
            MAX_LONG,
            "20,20,20,20," + "9" * 400,
            2**31 - 1,
        ),
        ("007", None, 5, None, "20,20,20,20," + "9" * 400, 1),
        ("MAIN", -1, 5, -3, None, 2),
        ("ü", 1, 5, 0, "20,20,20,20", 2),
        ("main", 1, 5, 4, "20,-20,20,20,20", 0),
        ("main", 0, 5, 4, "20,\t20,20,20,20\n", -4),
        ("main", 0, 5, 4, "", 1),
    ]
    return [
        (run_id, *config, submitted_at) for run_id, config in enumerate(run_configs, 1)
    ]


def _make_emissions(rng):
    seqs_by_run = {
        run_id: range(rng.randrange(1, 90)) for run_id in (5, 6, 7, 8, 9, 99)
    }
    seqs_by_run[1] = [seq for seq in range(13_000) if rng.random() > 0.01]
    seqs_by_run[2] = range(-70, 70)
    seqs_by_run[3] = [
        MIN_LONG,
        MIN_LONG + 1,
        -1,
        0,
        63,
        64,
        2**53 + 1,
        10**18 - 1,
        MAX_LONG - 1,
        MAX_LONG,
    ]
    seqs_by_run[4] = [
        *range(0, 4 * 1024, 4),
        *range(1, 4 * 1025, 4),
        *range(2, 4 * 1023, 4),
    ]
    rows = []
    for run_id, run_seqs in seqs_by_run.items():
        for index, seq in enumerate(run_seqs):
            attempts = rng.sample([0, 1, 3, 2**31 - 1], rng.choice([1, 1, 1, 2, 3]))
            base_ms = _start_ms(run_id) + index * 10
            rows += [
                (
                    run_id,
                    seq,
                    attempt,
                    rng.choice(PAYLOADS),
                    base_ms + rng.choice([0, -500, 7000]),
                )
                for attempt in attempts
            ]
    return rows


def _records(rng, emissions):
    latencies = [
        "0.0",
        "-0.0",
        "6.4E-5",
        "1.28E-4",
        "-3.0E-6",
        "0.001",
        "0.001001",
        "2.5E-6",
        "-2.5E-6",
        "4.9E-7",
    ]
    outlier_latencies = ["9999999.9999995", "0." + "0" * 6 + "4" + "9" * 12, "86.4"]
    published = [
        (
            run_id,
            emitted_ms + rng.choice([-1, 0, 40, 5000, 5001]),
            f"{seq:03},{rng.choice(latencies)}",
        )
        for run_id, seq, _, _, emitted_ms in emissions
        if run_id != 6
        and rng.random() > 0.1
        and not 40_000 < emitted_ms - START_MS < 52_000
    ]
    published += [
        (
            1,
            START_MS + 200_000 + delta_ms,
            f"{20_000 + delta_ms},{rng.choice(outlier_latencies)}",
        )
        for delta_ms in (0, 1999, 3999, 5998)
    ]
    published += [(rng.choice([1, 10]), START_MS, value) for value in MALFORMED_VALUES]
    published += [(11, START_MS, "5,0.002")]
    return [
        (
            run_id,
            "main",
            rng.randrange(2),
            offset * rng.choice([1, 1, 1, -(10**12)]),
            appended_ms,
            value,
        )
        for offset, (run_id, appended_ms, value) in enumerate(published)
    ]


def _make_registry_entries():
    # Synthetic keys and values, deliberately malformed for testing.
    timestamps = [
        None,
        "",
        " 5",
        "5\n",
        "5.0",
        "-5",
        "nil",
        "9" * 19,
        "9" * 18,
        "0005",
        str(START_MS),
        str(START_MS + 1),
    ]
    keys = [
        "012",
        "+13",
        "14 ",
        "lock:15",
        "-0",
        "-3",
        "",
        "17\n",
        "555555",
        str(10**18 - 1),
        str(MAX_LONG),
    ]
    return [
        *((run_id, key, "123") for run_id in (2, 3) for key in keys),
        *(
            (run_id, str(seq), timestamp)
            for run_id in (50, 99, 1)
            for seq, timestamp in enumerate(timestamps)
        ),
    ]


def _make_snapshots(rng):
    rows = []
    for snapshot_id in range(400):
        run_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 50, 99])
        started_ms = _start_ms(run_id) + rng.randrange(600) * 200
        completed_ms = rng.choice(
            [
                None,
                started_ms - 200,
                started_ms,
                started_ms + 30,
                started_ms + 200,
                started_ms + 400,
            ]
        )
        offset = rng.randrange(-80, 13_500 if run_id == 1 else 80)
        saved_offsets = rng.choice(
            [None, [], [5, None], [None, offset], [offset], [offset], [MAX_LONG]]
        )
        size = rng.choice([None, 4096, 4096 if run_id == 2 else rng.randrange(2**32)])
        rows.append(
            (
                snapshot_id,
                run_id,
                rng.choice([0, 0, 1]),
                started_ms,
                completed_ms,
                size,
                saved_offsets,
            )
        )
    return [
        *rows,
        (-1, 5, 2, 0, 2**50, None, None),
        (-2, 1, 2, START_MS + 70_000, START_MS + 95_000, 1, None),
    ]


def _make_failures(rng):
    rows = []
    for failure_id in range(60):
        run_id = rng.choice([1, 1, 1, 2, 3, 4, 6, 50, 99])
        failed_ms = (
            _start_ms(run_id) + rng.randrange(-4, 300 if run_id == 1 else 30) * 500
        )
        restored_ms = rng.choice([None, failed_ms - 1, failed_ms + 900])
        cause = rng.choice([None, "", " Kill", "kill\nat x"])
        attempt = rng.choice([0, 1, 2, 2**31 - 1])
        region_no = rng.choice([None, 0, 7])
        rows.append(
            (failure_id, run_id, attempt, failed_ms, restored_ms, region_no, cause)
        )
    return [*rows, (60, *rows[0][1:])]


def _make_keyed_events(rng):
    keys = [1] * 12 + [None, 2, -2, MIN_LONG, MAX_LONG]
    event_ids = [MIN_LONG, MAX_LONG, *rng.sample(range(-500, 50_000), 5_000)]
    return [
        (
            event_id,
            rng.choice([*keys, rng.randrange(3, 60)]),
            rng.choice(PAYLOADS),
            rng.choice(
                [
                    None,
                    rng.randrange(-9, 9) * DAY_MS,
                    rng.randrange(-9 * DAY_MS, 9 * DAY_MS),
                ]
            ),
        )
        for event_id in event_ids
    ]


def _make_saved_buffers(rng, state_keys, lengths):
    stages = [
        "stateful1",
        "stateful2",
        "stateful3",
        "stateful5",
        "Stateful4",
        "stateful9",
    ]
    return [
        (
            *state_key,
            stage,
            (
                None
                if rng.random() < 0.1
                else rng.choices(PAYLOADS, k=rng.choice(lengths))
            ),
        )
        for state_key in state_keys
        for stage in stages
    ]


def _start_ms(run_id):
    """Return the run's start time. Run 2 spans the Unix epoch to catch incorrect rounding towards zero."""
    return -1_000 if run_id == 2 else START_MS
