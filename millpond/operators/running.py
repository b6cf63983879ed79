"""Running sums, maxima and minima over groups of any size.

A plain window sorts a whole group in one task, which does not scale to long runs or hot keys. This module counts the
rows per group first and splits each large group into blocks by its order column. Each block is windowed independently
and then combined with the carry from the preceding blocks. The carries are running aggregates over the block totals,
computed recursively. Small groups are not split and cost no more than a plain window.

Block assignment depends only on the values, so task recomputation is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.integers import as_column, floor_div
from millpond.operators.skew import join_lookup, find_skewed_keys, get_max_group_rows
from millpond.storage.workspace import materialize

_POSITION_COL = "_position"
_BLOCK_COL = "_block"
_IS_LARGE_COL = "_is_large"
_IS_PROBE_COL = "_is_probe"
_CARRY_COL = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that supports partial aggregation. `combine` merges two partial results; either may be null."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    total: str | None = None


def running_sum(value: Column | str, total: str | None = None) -> RunningAggregate:
    """Sum the preceding values, or return 0 if there are none. `total` names an output column for the group total."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), total
    )


def running_count(total: str | None = None) -> RunningAggregate:
    """Count the preceding rows. `total` names an output column for the group size."""
    return running_sum(F.lit(1).cast("long"), total)


def running_max(value: Column | str) -> RunningAggregate:
    """Take the maximum of the preceding values, ignoring nulls.

    For a struct whose first field is the order column, this is the most recent preceding value.
    """
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Take the minimum of the preceding values, ignoring nulls."""
    return RunningAggregate(as_column(value), F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    *,
    descending: bool = False,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same group.

    `keys` may be empty. The key columns and the integer `order_col` must not be null. `order_col` should be unique
    within a group; if a few rows share a value, `ties` must break the tie. Pre-aggregate heavily repeated values.

    `df` is materialized eagerly, so pass only the required columns.
    """
    position = F.col(order_col).cast("long")
    inputs = {name: agg.value for name, agg in aggs.items()}
    scan_input = materialize(df).withColumns(
        {**inputs, _POSITION_COL: F.bitwise_not(position) if descending else position}
    )
    return _prefix_scan(scan_input, list(keys), aggs, ties).drop(_POSITION_COL)


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add one column per aggregate to each probe row, computed over its group's facts as of its `order_col` value.

    This is equivalent to an inequality join followed by an aggregation, but never builds the joined pairs. Both
    DataFrames must have `keys` and `order_col`. `inclusive` controls whether facts tied with the probe are included.
    """
    is_probe = F.col(_IS_PROBE_COL)
    combined = facts.withColumn(_IS_PROBE_COL, F.lit(False)).unionByName(
        probes.withColumn(_IS_PROBE_COL, F.lit(True)), allowMissingColumns=True
    )
    fact_aggs = {
        name: replace(agg, value=F.when(~is_probe, agg.value))
        for name, agg in aggs.items()
    }
    tiebreaker = is_probe.asc() if inclusive else is_probe.desc()
    aggregated = with_running_aggregates(
        combined, keys, order_col, fact_aggs, descending=descending, ties=[tiebreaker]
    )
    return aggregated.filter(is_probe).select(*probes.columns, *aggs)


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    aggs: Mapping[str, RunningAggregate],
    ties: Sequence[Column | str],
) -> DataFrame:
    """Replace each aggregate's input column with its running value, and add any requested group totals."""
    max_rows = get_max_group_rows(df.sparkSession)
    skewed_keys = find_skewed_keys(df, keys, max_rows)
    if skewed_keys is None:
        return _scan_with_window(df, keys, aggs, ties)

    if keys:
        df = join_lookup(
            df, skewed_keys.withColumn(_IS_LARGE_COL, F.lit(True)), keys, "left"
        )
    else:
        df = df.withColumn(_IS_LARGE_COL, F.lit(True))
    df = df.withColumn(
        _BLOCK_COL,
        F.when(F.col(_IS_LARGE_COL), floor_div(_POSITION_COL, max_rows)).otherwise(0),
    )
    block_totals = (
        df.filter(_IS_LARGE_COL)
        .groupBy(*keys, F.col(_BLOCK_COL).alias(_POSITION_COL))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
    )
    total_cols = [agg.total for agg in aggs.values() if agg.total]
    carries = _prefix_scan(materialize(block_totals), keys, aggs, []).select(
        *keys,
        F.col(_POSITION_COL).alias(_BLOCK_COL),
        F.struct(*aggs, *total_cols).alias(_CARRY_COL),
    )
    carry = F.col(_CARRY_COL)
    return (
        _scan_with_window(df, [*keys, _BLOCK_COL], aggs, ties)
        .join(carries, [*keys, _BLOCK_COL], "left")
        .withColumns(
            {name: agg.combine(carry[name], F.col(name)) for name, agg in aggs.items()}
        )
        .withColumns({total: F.coalesce(carry[total], total) for total in total_cols})
        .drop(_IS_LARGE_COL, _BLOCK_COL, _CARRY_COL)
    )


def _scan_with_window(
    df: DataFrame,
    partition_cols: list[str],
    aggs: Mapping[str, RunningAggregate],
    ties: Sequence[Column | str],
) -> DataFrame:
    """Compute `_prefix_scan` with a plain window, for groups or blocks that are known to fit in one task."""
    window = Window.partitionBy(*partition_cols).orderBy(_POSITION_COL, *ties)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        agg.total: agg.aggregate(name).over(full_window)
        for name, agg in aggs.items()
        if agg.total
    }
    running_values = {
        name: agg.combine(F.lit(None), agg.aggregate(name).over(preceding_window))
        for name, agg in aggs.items()
    }
    return df.withColumns({**totals, **running_values})
