"""Utilities for detecting and handling skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div
from millpond.storage.workspace import cached, materialize

# Groups with more rows than this are split into blocks instead of being sorted in one task.
MAX_GROUP_ROWS_SETTING = "spark.millpond.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1 << 15

_KEY_HASH_COL = "_key_hash"


def get_max_group_rows(spark: SparkSession) -> int:
    max_rows = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    if max_rows < 2:
        raise ValueError(f"{MAX_GROUP_ROWS_SETTING} must be 2 or more, got {max_rows}")
    return max_rows


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups with more than `max_rows` rows, or None if there are none."""
    with cached(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    ) as skewed_keys:
        return None if skewed_keys.isEmpty() else materialize(skewed_keys).select(*keys)


def deduplicate_if_skewed(
    df: DataFrame, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `df` if a value of the integer `id_col` may be too frequent for one task; otherwise return it as is.

    Adjacent values are counted in buckets, grouped by `keys`, so that map-side aggregation reduces the shuffle size.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    bucket_counts = df.groupBy(*keys, floor_div(id_col, max_rows // 2)).count()
    return (
        df
        if bucket_counts.filter(F.col("count") > max_rows).isEmpty()
        else df.distinct()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per join key, without sending a hot key to a single task.

    No broadcast is forced. Spark broadcasts `lookup` if it is below the session's threshold, so pass a stored or
    materialized table, whose size is known. A larger table is shuffled, and adaptive query execution (AQE) splits
    the skewed partitions. AQE does so only if the join shares no shuffle with an adjacent aggregation, which the
    extra hashed join key guarantees.
    """
    key_hash = F.xxhash64(*on)
    hashed_df = df.withColumn(_KEY_HASH_COL, key_hash)
    hashed_lookup = lookup.withColumn(_KEY_HASH_COL, key_hash)
    return hashed_df.join(hashed_lookup, [_KEY_HASH_COL, *on], how).drop(_KEY_HASH_COL)
