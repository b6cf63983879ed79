"""Spark settings that scale task count with input size while keeping task size bounded.

Spark sizes tasks by compressed bytes, but the logs are 10 to 20 times larger in memory.
"""

from __future__ import annotations

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from millpond.session import scoped_conf

# Equivalent to a few hundred thousand rows of compressed logs.
MAX_TASK_BYTES = 4 << 20


def get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits each scan task to MAX_TASK_BYTES or a single row group."""
    return _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", MAX_TASK_BYTES)


def _cap_size_setting(
    spark: SparkSession, conf_key: str, max_bytes: int
) -> dict[str, str]:
    """Return an override that caps a size setting at `max_bytes`, or an empty dict if it is within the limit."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return (
        {conf_key: str(max_bytes)}
        if int(number) << 10 * " kmgtp".index(unit or " ") > max_bytes
        else {}
    )


def scoped_task_sizing(
    spark: SparkSession, row_count: int, rows_per_task: int = 500_000
) -> AbstractContextManager[None]:
    """Temporarily configure small scan and shuffle tasks for `row_count` rows. State partitions are unchanged."""
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    coalesce_conf = _cap_size_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 2 * MAX_TASK_BYTES
    )
    shuffle_conf = {
        initial_partitions_key: str(
            max(num_partitions, math.ceil(row_count / rows_per_task))
        )
    }
    return scoped_conf(
        spark, get_small_split_conf(spark) | coalesce_conf | shuffle_conf
    )
