"""CLI command handlers. Each docstring is the command's help text, and any returned DataFrame is shown or written."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from millpond.experiments.recovery import measure_recovery
from millpond.experiments.rig import settings_grid
from millpond.experiments.sustainable_rate import search_rates
from millpond.functions.routes import Route
from millpond.jobs.buffer_loads import KeyedBufferStore
from millpond.jobs.ingest import RecordStore
from millpond.jobs.keyed import KeyedJob
from millpond.jobs.registry import Registry
from millpond.jobs.routing import write_partitions
from millpond.jobs.sequenced import SequencedJob
from millpond.jobs.text import TextJob
from millpond.operators.positions import get_resume_points
from millpond.queries.catalog import QUERIES
from millpond.reports.delivery import compute_frontier
from millpond.sources.published import parse_records
from millpond.sources.replay import open_stream
from millpond.sources.tables import SCHEMAS, read_table, stream_table
from millpond.storage.topics import SinkConfig
from millpond.streaming import monitors
from millpond.streaming.flow import StreamingFlow, supervise
from millpond.streaming.throttle import release_into_table


def sequenced(spark: SparkSession, args: Namespace) -> None:
    """Stream events through five stages with padded state and publish their latency."""
    job = SequencedJob(
        open_stream(spark, args.data, "source_events", args.rps),
        args.work,
        args.settings,
        registry_entries=stream_table(spark, args.data, "registry_entries"),
        saved_buffers=_read_saved_buffers(spark, args, "saved_partition_state"),
        destination=_build_destination(args),
        sink_clock_ms=args.sink_clock_ms,
    )
    if args.follow:
        supervise(job.flows)
    else:
        job.drain()


def keyed(spark: SparkSession, args: Namespace) -> None:
    """Buffer the latest events per key in five stages."""
    events_df = open_stream(spark, args.data, "keyed_events", args.rps)
    saved_state_df = _read_saved_buffers(spark, args, "saved_key_state")
    _run_flows(
        args,
        KeyedJob(
            events_df, args.work, args.settings, saved_buffers=saved_state_df
        ).flow,
    )


def text(spark: SparkSession, args: Namespace) -> None:
    """Publish text messages unchanged."""
    messages_df = open_stream(spark, args.data, "text_messages")
    _run_flows(
        args,
        *TextJob(messages_df, args.work, args.topic, _build_destination(args)).flows,
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a table into another table with a rate limit."""
    release_into_table(
        open_stream(spark, args.data, args.table, args.rps), args.work, args.rps
    ).flow.drain()


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a monitoring table from the stream of published records."""
    records_df = parse_records(open_stream(spark, args.data, "topic_records"))
    if args.view == "windows":
        live_view = monitors.track_windowed_latency(
            records_df, args.work, args.window_ms, args.slide_ms
        )
    elif args.view == "spikes":
        live_view = monitors.track_latency_spikes(
            records_df, args.work, args.slow_ms, args.quiet_ms
        )
    elif args.view == "timeouts":
        emissions_df = open_stream(spark, args.data, "source_events")
        live_view = monitors.track_delivery_timeouts(
            emissions_df, records_df, args.work, args.timeout_ms
        )
    elif args.view == "deliveries":
        live_view = monitors.track_first_deliveries(records_df, args.work)
    else:
        live_view = monitors.track_delivered_seqs(records_df, args.work)
    _run_flows(args, live_view.flow)
    return (
        compute_frontier(live_view.table.read())
        if args.view == "frontier"
        else live_view.table.read()
    )


def route(spark: SparkSession, args: Namespace) -> None:
    """Write a table with one directory per partition."""
    write_partitions(
        read_table(spark, args.data, args.table),
        args.work,
        Route(args.by),
        args.column,
        args.parallelism,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append newly published records to a typed table and quarantine invalid ones."""
    RecordStore(spark, args.work).load(read_table(spark, args.data, "topic_records"))


def registry(spark: SparkSession, args: Namespace) -> None:
    """Merge emissions into the first-seen registry table, or prune it. The first run imports the text store."""
    registry_store = Registry(spark, args.work)
    registry_store.start_from(read_table(spark, args.data, "registry_entries"))
    if args.step == "merge":
        registry_store.merge(read_table(spark, args.data, "source_events"))
    else:
        registry_store.prune(
            get_resume_points(read_table(spark, args.data, "snapshot_log"))
        )


def loads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load a table of the latest events per key, resuming after the last applied period."""
    buffer_store = KeyedBufferStore(spark, args.work, args.capacity)
    buffer_store.catch_up(read_table(spark, args.data, "keyed_events"), args.period_ms)
    return buffer_store.ledger()


def experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure recovery or find the sustainable throughput for each region mode and state size."""
    emissions_df = read_table(spark, args.data, "source_events")
    grid = settings_grid(args.statesizes, args.settings)
    if args.kind == "recovery":
        return measure_recovery(emissions_df, grid, args.feed_s, args.slices)
    return search_rates(emissions_df, grid, args.slices)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    return QUERIES[args.name](spark, args.data)


def _read_saved_buffers(
    spark: SparkSession, args: Namespace, layout: str
) -> DataFrame | None:
    return (
        spark.read.schema(SCHEMAS[layout]).parquet(args.restore)
        if args.restore
        else None
    )


def _build_destination(args: Namespace) -> SinkConfig | None:
    return (
        SinkConfig(args.sink or "parquet", dict(args.sink_option))
        if args.sink or args.sink_option
        else None
    )


def _run_flows(args: Namespace, *flows: StreamingFlow) -> None:
    if args.follow:
        supervise(flows)
    else:
        for flow in flows:
            flow.drain()
