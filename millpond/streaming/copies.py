"""Deduplicate streaming records, no matter how late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import bitsets
from millpond.operators.skew import join_lookup
from millpond.storage.bucketed_table import BucketedTable, range_bucket_key

_OFFSET_BITMAP_KEYS = ["run_id", "log_partition", "word_no"]
_WORDS_PER_RANGE = 1 << 10


class SeenOffsetStore:
    """Tracks the log offsets seen so far in a bitmap table, using one bit per offset.

    Without a watermark to expire state, `dropDuplicates` would keep an entry for every record ever seen.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "run_id bigint, log_partition int, word_no bigint, seen bigint"
        self._table = BucketedTable(
            spark, path, schema, range_bucket_key("word_no", _WORDS_PER_RANGE)
        )

    def admit(self, records_df: DataFrame, batch_no: int) -> DataFrame:
        """Store a batch's offsets and return the records not seen in earlier batches. In-batch duplicates are kept."""
        indexed_df = records_df.withColumn("word_no", bitsets.word_index("log_offset"))
        bitmap_df = indexed_df.select(
            *_OFFSET_BITMAP_KEYS, bitsets.bit_mask("log_offset").alias("seen")
        )
        self._table.upsert(bitmap_df, _merge_bitmap_words, batch_no)
        return (
            join_lookup(
                indexed_df,
                self._table.read(before=batch_no),
                _OFFSET_BITMAP_KEYS,
                "left",
            )
            .filter(~bitsets.bitset_contains(F.zeroifnull("seen"), "log_offset"))
            .select(*records_df.columns)
        )


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy(*_OFFSET_BITMAP_KEYS).agg(F.bit_or("seen").alias("seen"))
