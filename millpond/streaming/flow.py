"""Start, stop and restart streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from itertools import cycle

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millpond.operators.latest import map_side_limit_conf
from millpond.session import scoped_conf, scoped_defaults, get_state_partition_count
from millpond.storage import files
from millpond.storage.workspace import cached, scratch_scope
from millpond.task_sizes import get_small_split_conf

_LOG = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_WATCH_SECONDS = 0.25
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"
_BATCH_DEFAULTS = {
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The logs compress to a few bytes per row, so even a small shuffle benefits from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


@dataclass(frozen=True)
class StreamingFlow:
    """A stream with its sink and checkpoint location. Each start resumes from the checkpoint.

    `conf` holds the default Spark settings for this query.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    conf: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        """Start a query that runs until stopped."""
        return self._start(processingTime="0 seconds")

    @contextmanager
    def running(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        """Run the query for the duration of the block, using small input splits regardless of batch size.

        File sources split each batch using the session's current config, not the query's copy of it.
        """
        with scoped_conf(self.spark, get_small_split_conf(self.spark)):
            with stopping(self._start(**trigger) if trigger else self.start()) as query:
                yield query

    def drain(self) -> None:
        """Process all available input, then stop."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()

    def run_one_batch(self) -> None:
        """Process the next batch and stop, leaving the remaining input for the next start."""
        with self.running(processingTime="24 hours") as query:
            await_first_batch(query)

    def drain_with_restart(self) -> None:
        """Like `drain`, but stop after one batch and restart from the checkpoint to exercise recovery."""
        self.run_one_batch()
        self.drain()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. It copies the session config on startup, so the defaults are only needed until then."""
        with scoped_defaults(
            self.spark,
            {**_get_stream_defaults(self.spark, self.checkpoint), **self.conf},
        ):
            return (
                self.writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def create_foreach_batch_flow(
    stream_df: DataFrame,
    work_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingFlow:
    """Create a flow that calls `on_batch` with each micro-batch and its number, then cleans up its scratch tables.

    The batch is cached, so it is read only once even if the callback reuses it.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Stateful queries disable adaptive query execution, but the callback's joins need it to handle skewed keys.
        aqe_scope = scoped_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        try:
            with aqe_scope, scratch_scope(), cached(batch_df):
                on_batch(batch_df, batch_no)
        except Py4JJavaError as error:
            # Spark hits a stack overflow when it inspects a Py4JJavaError from a batch that it has cancelled.
            raise RuntimeError(f"batch {batch_no} did not finish: {error}") from None

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    conf = {**_BATCH_DEFAULTS, **map_side_limit_conf(stream_df.sparkSession)}
    return StreamingFlow(stream_df.sparkSession, writer, f"{work_dir}/checkpoint", conf)


def group_by_non_null_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group a union of streams by numeric keys that are never null, marking them non-nullable in the schema.

    Spark omits empty sources when planning each batch. This can change column nullability, and Spark rejects a
    checkpoint whose key schema differs in nullability.
    """
    return df.withColumns({key: F.coalesce(key, F.lit(0)) for key in keys}).groupBy(
        *keys
    )


def supervise(flows: Sequence[StreamingFlow], max_restarts: int = 10) -> None:
    """Run flows concurrently until one is stopped. Restart failed flows individually from their checkpoints."""
    with ExitStack() as stack:
        queries = [stack.enter_context(flow.running()) for flow in flows]
        for index in cycle(range(len(flows))):
            try:
                if queries[index].awaitTermination(_WATCH_SECONDS):
                    return
            except StreamingQueryException as error:
                if max_restarts == 0:
                    raise
                max_restarts -= 1
                _LOG.warning(
                    "restarting from %s after: %s", flows[index].checkpoint, error
                )
                queries[index] = stack.enter_context(flows[index].running())


@contextmanager
def following(flows: Sequence[StreamingFlow]) -> Iterator[Callable[[], None]]:
    """Run flows, upstream first, for the duration of the block. Yield a function that waits for them to catch up."""
    with ExitStack() as stack:
        queries = [stack.enter_context(flow.running()) for flow in flows]

        def process_all_available() -> None:
            for query in queries:
                query.processAllAvailable()

        yield process_all_available


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def await_condition(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until the condition is true or the query terminates. If the query fails, its error is raised."""
    while not condition() and not query.awaitTermination(_POLL_SECONDS):
        pass


def await_first_batch(query: StreamingQuery) -> None:
    """Block until the query has committed a batch or found no input."""
    await_condition(
        query,
        lambda: query.status["message"].startswith("Waiting")
        or query.lastProgress is not None,
    )


def _get_stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    defaults = {
        # Keep state on disk instead of on the heap, and upload only the changes at each checkpoint.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
        # Tracking the state row count would cost a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # An idle query would otherwise list its input a hundred times a second.
        "spark.sql.streaming.pollingDelay": "100ms",
    }
    if files.is_local(spark, checkpoint_path):
        # Local renames are already atomic, and the default manager spawns shell processes for each rename.
        manager_class = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return defaults
