"""Assign consecutive offsets to the rows of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.functions.integers import floor_div
from millpond.operators.running import running_sum, with_running_aggregates
from millpond.operators.skew import get_max_group_rows


def number_events(events: DataFrame, id_col: str) -> DataFrame:
    """Assign a 0-based `seq` to the distinct rows, ordered by the integer `id_col` that uniquely identifies them.

    Each block of ids is numbered independently. A first pass over just the ids computes each block's start offset.
    """
    events_with_block = events.withColumn(
        "_id_block", floor_div(id_col, get_max_group_rows(events.sparkSession))
    )
    block_sizes = (
        events_with_block.groupBy("_id_block", bitsets.word_index(id_col))
        .agg(bitsets.bitset_agg(id_col).alias("ids"))
        .groupBy("_id_block")
        .agg(F.sum(F.bit_count("ids")).alias("_size"))
    )
    block_offsets = with_running_aggregates(
        block_sizes, [], "_id_block", {"_start": running_sum("_size")}
    )
    return (
        events_with_block.distinct()
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy("_id_block").orderBy(id_col)),
        )
        .join(block_offsets, "_id_block")
        .select((F.col("_start") + F.col("_place") - 1).alias("seq"), *events.columns)
    )
