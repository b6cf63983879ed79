"""Test skew-tolerant operators against plain Python. `small_tasks` forces them to split the larger groups."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millpond.operators.expiry import MAX_SCAN_TIMESTAMPS, register_with_expiry
from millpond.operators.intervals import merge_intervals
from millpond.operators.numbering import number_events
from millpond.operators.percentiles import build_distribution, mean, percentile, stddev
from millpond.operators.running import (
    aggregate_as_of,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.support import to_multiset, frame

pytestmark = pytest.mark.usefixtures("small_tasks")


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_cover_preceding_rows(spark, rng, descending):
    groups = {
        "hot": rng.sample(range(-200, 200), 150),
        "small": [-(2**63), 5, 2**63 - 1],
        "single": [0],
    }
    rows = [
        (key, position, rng.choice([None, rng.randrange(-9, 9)]))
        for key, positions in groups.items()
        for position in positions
    ]
    aggregates = {
        "n": running_count(total="size"),
        "sum": running_sum("x"),
        "max": running_max("x"),
        "min": running_min("x"),
    }
    df = spark.createDataFrame(rows, "key string, at bigint, x bigint")

    expected = Counter()
    for key, position, _ in rows:
        preceding = [
            x
            for other_key, other_position, x in rows
            if other_key == key
            and (other_position > position if descending else other_position < position)
        ]
        non_null = [x for x in preceding if x is not None]
        extremes = max(non_null, default=None), min(non_null, default=None)
        expected[
            key, position, len(groups[key]), len(preceding), sum(non_null), *extremes
        ] += 1
    result_df = with_running_aggregates(
        df, ["key"], "at", aggregates, descending=descending
    )
    assert to_multiset(result_df, "key", "at", "size", *aggregates) == expected


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [(True, [None, 0, 10, 10, 190]), (False, [None, None, 0, 10, 190])],
)
def test_aggregate_as_of_finds_latest_fact(spark, inclusive, expected):
    facts_df = spark.range(0, 200, 10).toDF("at")
    probes_df = spark.createDataFrame([(-1,), (0,), (10,), (11,), (999,)], "at bigint")
    result_df = aggregate_as_of(
        probes_df,
        facts_df,
        [],
        "at",
        {"latest": running_max("at")},
        inclusive=inclusive,
    )
    assert [row.latest for row in result_df.orderBy("at").collect()] == expected


def test_percentiles_are_exact_and_stddev_is_numerically_stable(spark, rng):
    values = sorted(10**12 + rng.randrange(40) for _ in range(1000))
    df = spark.createDataFrame([(1, x) for x in [*values, None]], "key int, x bigint")
    per_mille = [1, 70, 500, 999, 1000]
    aggregates = [
        mean("x"),
        stddev("x"),
        *(percentile("x", rank / 10) for rank in per_mille),
    ]
    actual_mean, actual_stddev, *percentiles = (
        build_distribution(df, ["key"], "x").agg(*aggregates).first()
    )
    assert percentiles == [values[rank - 1] for rank in per_mille]
    assert math.isclose(actual_mean, statistics.mean(values)) and math.isclose(
        actual_stddev, statistics.stdev(values)
    )


def test_intervals_merge_across_blocks(spark):
    chained = [(1, start, start + 1, 1) for start in range(-60, 60, 3)]
    nested = [
        (1, 100, 400, 1),
        *((1, start, start, 1) for start in range(110, 400, 20)),
    ]
    rows = [
        *chained,
        *nested,
        (1, 402, 402, 1),
        (1, 405, 406, 1),
        (2, 0, 0, 1),
        (2, 0, 0, 1),
    ]
    intervals_df = spark.createDataFrame(
        rows, "key int, start bigint, end bigint, parts bigint"
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], "start", "end", 2, {"parts": F.sum}
    )
    assert sorted(merged_df.collect()) == [
        (1, -60, 58, 40),
        (1, 100, 402, 17),
        (1, 405, 406, 1),
        (2, 0, 0, 2),
    ]


def test_numbering_has_no_gaps_or_duplicates(spark, rng):
    ids = [-(2**63), *sorted(rng.sample(range(-300, 300), 200)), 2**63 - 1]
    events_df = spark.createDataFrame(
        [(event_id, None) for event_id in ids * 2], "event_id bigint, payload string"
    )
    assert to_multiset(
        number_events(events_df, "event_id"), "seq", "event_id"
    ) == Counter(enumerate(ids))


@pytest.mark.parametrize("max_walked_times", [MAX_SCAN_TIMESTAMPS, 20])
def test_expired_keys_are_registered_again(spark, rng, max_walked_times):
    events = [
        (event_id, rng.choice([1, 1, 1, event_id % 7]), None, rng.randrange(-40, 40))
        for event_id in range(90)
    ]
    invalid_events = [(90, None, None, 5), (91, 1, None, None)]
    registry, expected = {}, Counter()
    for event_id, key, _, event_time in sorted(events, key=lambda event: event[3]):
        registered_at, generation = registry.get(key, (-math.inf, 0))
        if event_time - registered_at >= 10:
            registry[key] = (event_time, generation + 1)
        expected[event_id, key, *registry[key]] += 1

    events_df = frame(spark, "keyed_events", events + events[:9] + invalid_events)
    assert (
        to_multiset(register_with_expiry(events_df, 10, max_walked_times)) == expected
    )
