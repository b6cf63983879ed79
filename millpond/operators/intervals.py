"""Merge overlapping or nearby intervals (gaps and islands), for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.operators.running import running_max, with_running_aggregates


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each interval with the earlier ones in its group if it starts at most `max_gap` after they end.

    `measures` maps additional columns to their aggregate functions (`F.sum`, `F.min` or `F.max`).
    The result has the same schema as the input, so it can be merged again with intervals that arrive later.
    """
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {start_col: F.min, end_col: F.max, **measures}.items()
    ]
    # Intervals that start in the same bucket always merge, so pre-aggregate them on the map side.
    buckets = intervals.groupBy(
        *keys, floor_div(start_col, max_gap + 1).alias("cell")
    ).agg(*agg_exprs)
    with_previous_end = with_running_aggregates(
        buckets, keys, "cell", {"reach": running_max(end_col)}
    )
    is_continuation = F.coalesce(
        F.try_subtract(start_col, "reach") <= max_gap, F.lit(False)
    )
    with_island_starts = with_previous_end.withColumn(
        "opens", F.when(~is_continuation, F.col("cell"))
    )
    return (
        with_running_aggregates(
            with_island_starts, keys, "cell", {"opened_at": running_max("opens")}
        )
        .groupBy(*keys, F.coalesce("opens", "opened_at").alias("cell"))
        .agg(*agg_exprs)
        .drop("cell")
    )
