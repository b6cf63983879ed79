"""Exact percentiles of an integer column, for groups of any size.

Spark's built-in exact percentile collects all of a group's distinct values in one task. This module builds a
distributed histogram and ranks it with a running sum, so the percentile becomes an ordinary aggregate:

    build_distribution(records, ["run_id"], "latency_ms").groupBy("run_id").agg(percentile("latency_ms", 99))
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.operators.running import running_sum, with_running_aggregates

_WEIGHT_COL = "_weight"
_WEIGHT_BELOW_COL = "_below"
_TOTAL_WEIGHT_COL = "_total"
_VALUE_SUM_COL = "_value_sum"


def build_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Build the distribution used by this module's aggregates: one row per group and distinct non-null value.

    Each input row has weight 1 unless a `weight` column is given.
    """
    count = F.sum(weight) if weight else F.count("*")
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count.alias(_WEIGHT_COL))
    )
    aggs = {
        _WEIGHT_BELOW_COL: running_sum(_WEIGHT_COL, total=_TOTAL_WEIGHT_COL),
        "_value_sum_below": running_sum(
            _weighted_value(value_col), total=_VALUE_SUM_COL
        ),
    }
    return with_running_aggregates(histogram, keys, value_col, aggs)


def percentile(value_col: str, percent: float) -> Column:
    """Aggregate `build_distribution` output to the value at ascending rank ceil(percent * n / 100)."""
    quantile = Fraction(str(percent)) / 100
    reaches_rank = (
        F.col(_WEIGHT_BELOW_COL) + F.col(_WEIGHT_COL)
    ) * quantile.denominator >= F.col(_TOTAL_WEIGHT_COL) * quantile.numerator
    return F.min(F.when(reaches_rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate `build_distribution` output to the median, taking the lower middle value for an even count."""
    return percentile(value_col, 50)


def row_count() -> Column:
    """Aggregate `build_distribution` output to the weighted count of its input rows."""
    return F.sum(_WEIGHT_COL)


def mean(value_col: str) -> Column:
    """Aggregate `build_distribution` output to the weighted mean of its input values."""
    return F.sum(_weighted_value(value_col)) / row_count()


def stddev(value_col: str) -> Column:
    """Aggregate `build_distribution` output to the sample standard deviation, or null for a single row.

    Values are centred on the mean, so a small spread around a large value is not lost to rounding.
    """
    deviation = F.col(value_col) - F.col(_VALUE_SUM_COL) / F.col(_TOTAL_WEIGHT_COL)
    return F.sqrt(
        F.try_divide(F.sum(deviation * deviation * F.col(_WEIGHT_COL)), row_count() - 1)
    )


def _weighted_value(value_col: str) -> Column:
    return F.col(value_col).cast("double") * F.col(_WEIGHT_COL)
