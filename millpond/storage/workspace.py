"""Work folders and intermediate tables in storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millpond.session import SPLIT_SMALL_FILES_CONF, is_local_session, scoped_defaults
from millpond.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_IN_SCOPE: ContextVar[list[files.ManagedFolder] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millpond-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/millpond/{files.generate_unique_name(label)}"


def write_table(
    frame: DataFrame, path: str, *partition_by: str, **options: int | str
) -> DataFrame:
    """Write a new Parquet table and read it back. If the path exists, fail without modifying it."""
    with scoped_defaults(frame.sparkSession, SPLIT_SMALL_FILES_CONF):
        frame.write.options(**options).partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_once(
    frame: DataFrame, path: str, file_format: str = "parquet", **options: int | str
) -> None:
    """Write a DataFrame to `path` atomically. If the path already exists, the DataFrame is not evaluated."""
    if not files.exists(frame.sparkSession, path):
        with files.new_folder(frame.sparkSession, path) as staging_folder:
            frame.write.format(file_format).options(**options).save(staging_folder.path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a shared scratch path, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    scratch_folder = files.ManagedFolder(
        spark, f"{get_shared_folder(spark)}/millpond", "scratch"
    )
    files.make_folder(spark, scratch_folder.path)
    if (scoped_folders := _SCRATCH_IN_SCOPE.get()) is None:
        scratch_folder.remove_at_exit()
    else:
        scoped_folders.append(scratch_folder)
    return f"{scratch_folder.path}/{label}"


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a table in a scratch folder.

    The table survives executor loss, truncates the lineage, and gives the planner an actual size to use when
    deciding whether to broadcast it.
    """
    path = create_scratch_folder(frame.sparkSession, "table")
    # Disabling dictionary encoding speeds up the write and keeps the on-disk size closer to the in-memory size.
    return write_table(
        frame, path, *partition_by, **{"parquet.enable.dictionary": "false"}
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames built inside the block must not be used afterwards."""
    scoped_folders: list[files.ManagedFolder] = []
    token = _SCRATCH_IN_SCOPE.set(scoped_folders)
    try:
        yield
    finally:
        _SCRATCH_IN_SCOPE.reset(token)
        for scratch_folder in scoped_folders:
            scratch_folder.remove()
