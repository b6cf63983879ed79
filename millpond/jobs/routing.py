"""Write a partitioned table using a partition strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millpond.functions.routes import Route
from millpond.session import scoped_conf, scoped_defaults
from millpond.storage.workspace import write_table
from millpond.task_sizes import MAX_TASK_BYTES, get_small_split_conf

# Each task keeps one file open per output partition. Above this limit, it falls back to sorting its remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def write_partitions(
    df: DataFrame, path: str, strategy: Route, column: str, partitions: int
) -> DataFrame:
    """Write rows to `partition_no=<n>` directories under a new `path` and read them back.

    Every task writes to every partition directory. This avoids a shuffle, so parallelism is not limited by a low
    partition count or a hot key.
    """
    spark = df.sparkSession
    partitioned_df = df.withColumn(
        "partition_no", strategy.partition(column, partitions)
    )
    with scoped_defaults(spark, _CONCURRENT_WRITER_CONF), scoped_conf(
        spark, get_small_split_conf(spark)
    ):
        # Limit the row group size because each open file buffers one in memory.
        return write_table(
            partitioned_df,
            path,
            "partition_no",
            **{"parquet.block.size": MAX_TASK_BYTES},
        )
