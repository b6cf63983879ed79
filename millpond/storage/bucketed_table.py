"""A bucketed Parquet table of current rows, where each batch rewrites only the affected buckets.

Each batch is committed atomically as a folder containing the new versions of those buckets. A bucket is read from the
latest batch that contains it, so there is no merge on read and the table behaves the same at any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.functions.integers import floor_div
from millpond.session import get_state_partition_count
from millpond.storage import files
from millpond.storage.batch_table import RETAINED_VERSIONS

# Number of buckets in a new table. More buckets make small batches cheaper, but large batches write more files.
BUCKETS_SETTING = "spark.millpond.tableBuckets"

# Reduces its input to the current rows for each key. Must give the same result when applied incrementally.
MergeFunction = Callable[[DataFrame], DataFrame]


def range_bucket_key(position_col: str, range_size: int) -> Column:
    """Build a bucket key that co-locates adjacent positions of a run and spreads long runs across all buckets."""
    return F.hash("run_id") + floor_div(position_col, range_size)


class BucketedTable:
    """A table bucketed by the integer expression `place` (the bucket key).

    Batches must arrive in ascending order, from one writer at a time. Replaying a committed batch is a no-op. A writer
    only cleans up the stale versions that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        place: Column,
        min_buckets: int = 1,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        num_buckets = max(
            min_buckets,
            int(
                spark.conf.get(BUCKETS_SETTING, None)
                or get_state_partition_count(spark)
            ),
        )
        self._bucket_count = int(
            files.get_or_persist_value(spark, f"{path}/_buckets", str(num_buckets))
        )
        self._bucket = F.pmod(place, F.lit(self._bucket_count)).alias("bucket")
        self._own_versions: dict[int, list[files.ManagedFolder]] = defaultdict(list)

    def has(self, batch_no: int) -> bool:
        return any(
            batch_no <= committed_batch_no
            for committed_batch_no in self._batch_numbers()
        )

    def buckets(self) -> set[int]:
        """Return all bucket IDs, or an empty set if no batch has been committed."""
        return set(range(self._bucket_count if self._batch_numbers() else 0))

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the subset of `buckets` that the rows in `df` map to."""
        return (
            {row.bucket for row in df.select(self._bucket).distinct().collect()}
            if self.buckets()
            else set()
        )

    def upsert(self, df: DataFrame, merge_fn: MergeFunction, batch_no: int) -> None:
        """Merge `df` with the existing rows in the affected buckets. `df` is evaluated twice unless it is cached."""
        if not self.has(batch_no):
            affected_buckets = self.touched_by(df)
            self.rewrite(
                affected_buckets,
                merge_fn(df.unionByName(self.read(affected_buckets))),
                batch_no,
            )

    def rewrite(self, buckets: Collection[int], df: DataFrame, batch_no: int) -> None:
        """Overwrite `buckets` with `df`, which must not contain rows for any other non-empty bucket."""
        if self.has(batch_no):
            return
        with files.new_folder(self._spark, f"{self._path}/batch_{batch_no}") as folder:
            df.select("*", self._bucket).hint("rebalance", "bucket").write.partitionBy(
                "bucket"
            ).parquet(folder.path)
            written_buckets = self._buckets_in(folder.path)
            for empty_bucket in set(buckets) - written_buckets:
                files.make_folder(self._spark, f"{folder.path}/bucket={empty_bucket}")
        for bucket in written_buckets.union(buckets):
            self._own_versions[bucket].append(folder)
            if len(self._own_versions[bucket]) > RETAINED_VERSIONS:
                self._remove(bucket, self._own_versions[bucket].pop(0))

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read a snapshot of all or selected buckets, now or `before` a recent batch. Later batches don't affect it."""
        remaining_buckets = self.buckets() if buckets is None else set(buckets)
        paths = []
        for batch_no in sorted(self._batch_numbers(), reverse=True):
            if remaining_buckets and (before is None or batch_no < before):
                folder = f"{self._path}/batch_{batch_no}"
                found_buckets = remaining_buckets & self._buckets_in(folder)
                paths += [f"{folder}/bucket={bucket}" for bucket in found_buckets]
                remaining_buckets -= found_buckets
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _batch_numbers(self) -> list[int]:
        return [
            int(name.removeprefix("batch_"))
            for name in files.list_entry_names(self._spark, self._path)
        ]

    def _buckets_in(self, folder: str) -> set[int]:
        return {
            int(name.removeprefix("bucket="))
            for name in files.list_entry_names(self._spark, folder)
        }

    def _remove(self, bucket: int, folder: files.ManagedFolder) -> None:
        folder.remove(f"bucket={bucket}")
        if not any(folder in versions for versions in self._own_versions.values()):
            folder.remove()
