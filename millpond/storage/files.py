"""Hadoop FileSystem helpers that resolve the file system from each path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that this module can delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{generate_unique_name(label)}"

    def remove(self, *names: str) -> None:
        """Recursively delete the folder, or only the subpath formed by joining `names`."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, "/".join([self.path, *names])
        )
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[ManagedFolder]:
    """Yield a hidden staging folder, and commit it to `path` with a single rename if the block succeeds."""
    staging_folder = ManagedFolder(spark, path.rpartition("/")[0], "_unfinished")
    yield staging_folder
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, staging_folder.path)
    rename(spark, staging_folder.path, path)
    staging_folder.path = path


def get_or_persist_value(spark: SparkSession, folder: str, choice: str) -> str:
    """Return the value stored in `folder`. If there is none, persist `choice` across restarts and return it."""
    if stored_values := list_entry_names(spark, folder):
        return stored_values[0]
    make_folder(spark, f"{folder}/{choice}")
    return choice


def generate_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return True if the path is on a mounted file system rather than a distributed one or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's direct children, skipping names Spark treats as hidden. Return [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(("_", "."))]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
