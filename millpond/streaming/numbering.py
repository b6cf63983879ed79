"""Assign gapless sequence numbers to streaming rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.storage.batch_table import BatchTable
from millpond.streaming.flow import create_foreach_batch_flow
from millpond.streaming.live_table import LiveTable

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_IN_TASK_MASK = (1 << 33) - 1


def assign_stream_sequence_numbers(stream_df: DataFrame, work_dir: str) -> LiveTable:
    """Build a live table of the stream's rows, adding a zero-based `seq` and each row's `batch_no`.

    Each partition is numbered from where the previous one ends, which avoids a shuffle. The next offset is saved
    after a batch's rows and before its checkpoint, so replaying a batch is idempotent.
    """
    spark = stream_df.sparkSession
    output_table = BatchTable(
        spark,
        f"{work_dir}/table",
        f"{stream_df.schema.toDDL()}, seq bigint, batch_no bigint",
    )
    offset_table = BatchTable(spark, f"{work_dir}/position", "next_seq bigint")

    def number_batch(batch_df: DataFrame, batch_no: int) -> None:
        saved_offset = offset_table.read(before=batch_no).first()
        rows_per_partition = dict(
            batch_df.groupBy(F.spark_partition_id()).count().collect()
        )
        partition_sizes = (
            rows_per_partition.get(partition_id, 0)
            for partition_id in range(max(rows_per_partition, default=0) + 1)
        )
        start_offsets = list(
            accumulate(
                partition_sizes, initial=saved_offset.next_seq if saved_offset else 0
            )
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        seq = F.get(F.lit(start_offsets), F.spark_partition_id()) + row_index
        output_table.append(
            batch_df.withColumns(
                {"seq": seq, "batch_no": F.lit(batch_no).cast("long")}
            ),
            batch_no,
        )
        offset_table.replace(
            spark.range(1, numPartitions=1).select(
                (F.col("id") + start_offsets[-1]).alias("next_seq")
            ),
            batch_no,
        )

    return LiveTable(
        create_foreach_batch_flow(stream_df, work_dir, number_batch), output_table
    )
