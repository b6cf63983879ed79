import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.integers import floor_div, power_of_two_floor
from millpond.functions.records import (
    format_record,
    is_record,
    payload_bytes,
    to_wire_latency,
    record_latency_ms,
    record_seq,
)
from millpond.functions.routes import Route
from tests.awkward_log import MALFORMED_VALUES, MAX_LONG, MIN_LONG
from tests.brute_force import get_partition

BOUNDARY_VALUES = [
    MIN_LONG,
    MIN_LONG + 1,
    -(2**53) - 1,
    *range(-70, 70),
    2**53 + 1,
    MAX_LONG - 1,
    MAX_LONG,
]


def evaluate(spark, values, column, data_type="bigint"):
    """Evaluate a column expression for each input value, exposed as column `x`."""
    return [
        row[0]
        for row in spark.createDataFrame([(x,) for x in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("divisor", [1, 7, 1000])
def test_floor_div_is_exact_over_64_bits(spark, divisor):
    assert evaluate(spark, BOUNDARY_VALUES, floor_div("x", divisor)) == [
        x // divisor for x in BOUNDARY_VALUES
    ]


def test_power_of_two_floor(spark):
    values = [1, 2, 3, 1023, 1024, 2**62 - 1, MAX_LONG]
    assert evaluate(spark, values, power_of_two_floor("x")) == [
        1,
        2,
        2,
        512,
        1024,
        2**61,
        2**62,
    ]


@pytest.mark.parametrize("partitions", [1, 3, 4])
@pytest.mark.parametrize("route", [Route.MODULO, Route.BLOCK])
def test_partition_strategies_match_reference(spark, route, partitions):
    expected = [get_partition(route, x, partitions) for x in BOUNDARY_VALUES]
    assert (
        evaluate(spark, BOUNDARY_VALUES, route.partition("x", partitions)) == expected
    )


def test_key_hash_distributes_keys_that_skew_under_modulo(spark):
    assert set(
        evaluate(spark, range(-400, 400, 4), Route.KEY_HASH.partition("x", 4))
    ) == {0, 1, 2, 3}


def test_partition_strategy_rejects_zero_partitions():
    with pytest.raises(ValueError, match="at least one partition"):
        Route.MODULO.partition("x", 0)


def test_bitset_members_round_trip(spark):
    numbers = spark.createDataFrame([(x,) for x in BOUNDARY_VALUES * 2], "x bigint")
    words = numbers.groupBy(bitsets.word_index("x").alias("no")).agg(
        bitsets.bitset_agg("x").alias("word")
    )
    decoded = words.select(
        *(
            decode("no", "word")
            for decode in (bitsets.members, bitsets.lowest, bitsets.highest)
        )
    ).collect()
    assert sorted(x for members, _, _ in decoded for x in members) == BOUNDARY_VALUES
    assert all(
        (members[0], members[-1]) == (lowest, highest)
        for members, lowest, highest in decoded
    )


def format_shortest_double(latency):
    if latency == 0 or 1e-3 <= abs(latency) < 1e7:
        return repr(latency)
    mantissa, exponent = f"{Decimal(repr(latency)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_format_record_uses_shortest_double_representation(spark):
    rng = random.Random(1)
    latencies = [
        *range(-1100, 1100),
        *(base**power for base in (2, 5, 10) for power in range(19)),
    ]
    latencies += [
        rng.randrange(10**digits) for digits in range(4, 19) for _ in range(500)
    ]
    formatted = evaluate(
        spark, latencies, format_record(F.lit(433), to_wire_latency("x"))
    )
    assert formatted == [f"433,{format_shortest_double(ms / 1e6)}" for ms in latencies]


def test_records_round_trip_exactly(spark):
    latencies = [0, 1, -1, 64, 999, 1000, 86_400_000, 10**13 - 1]
    value = format_record(F.abs("x"), to_wire_latency("x"))
    parsed = evaluate(
        spark,
        latencies,
        F.struct(is_record(value), record_seq(value), record_latency_ms(value)),
    )
    assert parsed == [(True, abs(ms), ms) for ms in latencies]


def test_half_milliseconds_round_away_from_zero(spark):
    values = [
        "1,5.0E-7",
        "1,-5.0E-7",
        "1,4.9E-7",
        "1,1.0000025",
        "1,0." + "0" * 6 + "4" + "9" * 60,
    ]
    assert evaluate(spark, values, record_latency_ms("x"), "string") == [
        1,
        -1,
        0,
        1_000_003,
        0,
    ]


def test_is_record_rejects_malformed_values(spark):
    assert not any(evaluate(spark, MALFORMED_VALUES, is_record("x"), "string"))


def test_payloads_are_measured_in_bytes(spark):
    assert evaluate(
        spark, [None, "", "a\0", "ö", "🛰"], payload_bytes("x"), "string"
    ) == [0, 0, 2, 2, 4]
