"""Select the latest N distinct rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.operators.running import running_count, with_running_aggregates
from millpond.operators.skew import deduplicate_if_skewed, get_max_group_rows

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, capacity: int
) -> DataFrame:
    """Keep the top `capacity` rows per group by `order_col`. Rows with equal `keys` and `order_col` are duplicates.

    Adds `age`, which is 1 for the newest row, and `held`, the number of rows retained for the group.

    No task processes the full history of a hot key. Normally the limit is applied on the map side and the remaining
    rows are shuffled once. All duplicates of a recent row would pass that limit, so heavily duplicated input is
    deduplicated first. If the capacity is too large for a map-side limit, hot keys are ranked in blocks.
    """
    if not is_limited_on_map_side(df.sparkSession, capacity):
        ranked = with_running_aggregates(
            df.distinct(),
            keys,
            order_col,
            {"age": running_count(total="held")},
            descending=True,
        )
        return ranked.filter(F.col("age") < capacity).withColumns(
            {"age": F.col("age") + 1, "held": F.least("held", F.lit(capacity))}
        )
    return keep_latest_by_window(
        deduplicate_if_skewed(df, order_col), keys, order_col, capacity
    )


def keep_latest_by_window(
    df: DataFrame, keys: Sequence[str], order_col: str, capacity: int
) -> DataFrame:
    """Compute `keep_latest` with a plain window, for input that will not overload a single task."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn("age", F.dense_rank().over(newest_first))
        .filter(F.col("age") <= capacity)
        .withColumns(
            {
                "held": F.max("age").over(full_window),
                "_age_before": F.lag("age", 1, 0).over(newest_first),
            }
        )
        .filter(F.col("age") > F.col("_age_before"))
        .drop("_age_before")
    )


def is_limited_on_map_side(spark: SparkSession, rank: int) -> bool:
    """Return True if Spark also applies a window group limit of `rank` before the shuffle."""
    return rank <= int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING))


def map_side_limit_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that enables map-side window group limits for any group that fits in a task.

    Spark's default threshold is smaller than one state unit.
    """
    return {_WINDOW_GROUP_LIMIT_SETTING: str(get_max_group_rows(spark))}


def last_entries(entries: Column | str, capacity: Column | str) -> Column:
    """Return the last `capacity` elements of an array buffer, or the whole array if it is shorter."""
    length = F.least(F.size(entries), capacity).cast("int")
    return F.slice(entries, F.size(entries) - length + 1, length)
