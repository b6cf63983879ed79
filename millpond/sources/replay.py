"""Stream static and growing tables. The file source reads whole files, so a micro-batch holds at least one file."""

from __future__ import annotations

import math
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.sources.tables import read_table, stream_files, stream_table, table_path
from millpond.storage import files
from millpond.storage.topics import SinkConfig
from millpond.storage.workspace import create_scratch_folder, write_once

# A few million rows of compressed logs, which one task can sort without spilling.
BATCH_BYTES_PER_CORE = 64 << 20

# Input bytes per batch for each row per second of the rate limit. This keeps a batch to a few seconds.
_BATCH_BYTES_PER_RPS = 64
# A split file is spread across all cores, subject to these bounds on rows per output file.
_MIN_ROWS_PER_FILE = 1_000
_MAX_ROWS_PER_FILE = 1_000_000
_IN_PLACE, _CUT = "in_place", "cut_"


def open_stream(
    spark: SparkSession, data_dir: str, table_name: str, rps: int | None = None
) -> DataFrame:
    """Stream a table in place, with batches sized for the cluster and capped by the optional `rps` rate limit."""
    return stream_table(
        spark,
        data_dir,
        table_name,
        maxBytesPerTrigger=get_target_batch_bytes(spark, rps),
    )


def watch_folder(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files arriving in a folder, up to the target size per batch. Create the folder if missing."""
    files.make_folder(spark, path)
    return stream_files(
        spark, path, schema, maxBytesPerTrigger=get_target_batch_bytes(spark), **options
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str | None = None,
    min_batches: int = 2,
) -> DataFrame:
    """Stream a table's existing data in at least `min_batches` batches, so a job can be stopped between them.

    The table is read in place, unless it is a single file on first start, in which case a split copy of that file is
    read. The read mode and the copy are persisted in `work_dir`; without one, they are private to this stream and
    deleted on exit.
    """
    table = read_table(spark, data_dir, table_name)
    replay_dir = (
        f"{work_dir or create_scratch_folder(spark, 'input')}/replay/{table_name}"
    )
    file_names = [path.rpartition("/")[2] for path in table.inputFiles()]
    files_per_batch = _compute_files_per_batch(
        spark, table_path(data_dir, table_name), len(file_names), min_batches
    )
    in_place_stream = stream_table(
        spark, data_dir, table_name, maxFilesPerTrigger=files_per_batch
    )
    read_mode = files.get_or_persist_value(
        spark,
        f"{replay_dir}/choice",
        _CUT + quote(file_names[0]) if len(file_names) == 1 else _IN_PLACE,
    )
    if read_mode == _IN_PLACE:
        return in_place_stream

    is_split_file = F.col("_metadata.file_name") == unquote(
        read_mode.removeprefix(_CUT)
    )
    split_dir = f"{replay_dir}/pieces"
    if not files.exists(spark, split_dir):
        write_once(
            table.filter(is_split_file),
            split_dir,
            maxRecordsPerFile=_compute_rows_per_file(table, min_batches),
        )
    files_per_batch = _compute_files_per_batch(
        spark, split_dir, len(files.list_entry_names(spark, split_dir)), min_batches
    )
    return stream_files(
        spark, split_dir, table.schema, maxFilesPerTrigger=files_per_batch
    ).union(in_place_stream.filter(~is_split_file))


class IncrementalReplaySource:
    """A source that replays stored rows incrementally into a scratch table and exposes it as `stream`."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        path = create_scratch_folder(spark, "deliveries")
        self.stream = watch_folder(spark, path, schema)
        self._table = SinkConfig.folder(path)
        self._delivered = 0

    def deliver(self, df: DataFrame) -> None:
        self._delivered += 1
        self._table.send(df, self._delivered)


def get_target_batch_bytes(spark: SparkSession, rps: int | None = None) -> int:
    """Return the target input bytes per batch, based on cluster size and the optional `rps` rate limit."""
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return batch_bytes if rps is None else min(batch_bytes, rps * _BATCH_BYTES_PER_RPS)


def _compute_files_per_batch(
    spark: SparkSession, path: str, file_count: int, min_batches: int
) -> int:
    num_batches = max(
        min_batches,
        math.ceil(files.get_size_in_bytes(spark, path) / get_target_batch_bytes(spark)),
    )
    return max(1, math.ceil(file_count / num_batches))


def _compute_rows_per_file(table: DataFrame, num_batches: int) -> int:
    rows_per_batch = max(1, math.ceil(table.count() / num_batches))
    usable_cores = min(
        table.sparkSession.sparkContext.defaultParallelism,
        rows_per_batch // _MIN_ROWS_PER_FILE,
    )
    return math.ceil(
        rows_per_batch
        / max(usable_cores, math.ceil(rows_per_batch / _MAX_ROWS_PER_FILE))
    )
