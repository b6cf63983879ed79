"""A Parquet table with exactly-once writes of numbered batches.

A restarted job replays its last batch, so each batch is written to its own folder, visible only once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millpond.storage import files

# Number of versions retained for readers that started before the latest one was written.
RETAINED_VERSIONS = 8


class BatchTable:
    """A table with idempotent batch writes. Batches must arrive in ascending order, from one writer at a time.

    A writer deletes only the expired versions that it wrote itself. `options` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, **options: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._options = options
        self._own_copies: list[files.ManagedFolder] = []

    def last_batch_no(self) -> int | None:
        return max((batch_no for batch_no, _ in self._batches()), default=None)

    def has(self, batch_no: int) -> bool:
        return any(
            batch_no <= committed_batch_no for committed_batch_no, _ in self._batches()
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        if not self.has(batch_no):
            self._write(df, f"added_{batch_no}")

    def replace(self, df: DataFrame, batch_no: int) -> None:
        """Overwrite the table's contents with `df`."""
        if not self.has(batch_no):
            self._own_copies.append(self._write(df, f"full_{batch_no}"))
        if len(self._own_copies) > RETAINED_VERSIONS:
            self._own_copies.pop(0).remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current contents, or the contents `before` a recent batch. Later batches don't affect the result."""
        paths = []
        for batch_no, kind in self._batches():
            if before is None or batch_no < before:
                if kind == "full":
                    paths.clear()
                paths.append(f"{self._path}/{kind}_{batch_no}")
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, name: str) -> files.ManagedFolder:
        with files.new_folder(self._spark, f"{self._path}/{name}") as folder:
            df.write.options(**self._options).parquet(folder.path)
        return folder

    def _batches(self) -> list[tuple[int, str]]:
        name_parts = (
            name.split("_") for name in files.list_entry_names(self._spark, self._path)
        )
        return sorted((int(batch_no), kind) for kind, batch_no in name_parts)
