"""SparkSession setup with defaults tuned for the log tables, and helpers for temporary config overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A saved buffer is an array of thousands of payloads, and the vectorized reader would load 4096 such arrays at once.
DISABLE_NESTED_VECTORIZED_READER_CONF = {
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false"
}
# The logs compress to a few bytes per row, so even a small file is worth splitting across several tasks.
SPLIT_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "1m"}

# Leave headroom for the cluster to scale out.
_MIN_CLUSTER_PARTITIONS = 200

_DEFAULT_CONF = {
    **DISABLE_NESTED_VECTORIZED_READER_CONF,
    **SPLIT_SMALL_FILES_CONF,
    "spark.ui.enabled": "false",
    # For many small jobs, recording the Python call site of every expression takes longer than the job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions. Each costs one write per batch, and the count cannot be changed later."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_session(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply session config within a `with` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scoped_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `scoped_conf`, but apply only the keys that are not already set on the session."""
    return scoped_conf(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. Their Spark jobs are cancelled with the caller's."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
