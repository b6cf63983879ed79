"""Routing queries: partition assignment and the resulting shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.routes import Route
from millpond.jobs.routing import write_partitions
from millpond.operators.keyed_buffers import drop_null_keys
from millpond.queries import sql_terms as sql
from millpond.queries.standard import SETTINGS
from millpond.reports.traffic import compute_exchange_matrix
from millpond.sources.tables import read_table, read_tables
from millpond.storage.workspace import new_work_folder


def route_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emissions to four partitions by offset, so a replay lands in the same partition as its original."""
    return _route_emissions(spark, data_dir, Route.MODULO)


ROUTE_MODULO_SQL = f"""
select run_id, seq, attempt, payload, {sql.floor_mod("seq", 4)}::int as partition_no from source_events
"""


def route_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emissions to four partitions in blocks of four consecutive offsets."""
    return _route_emissions(spark, data_dir, Route.BLOCK)


ROUTE_BLOCK_SQL = f"""
select run_id, seq, attempt, payload, {sql.floor_mod(sql.floor_div("seq", 4), 4)}::int as partition_no from source_events
"""


def route_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed events to four partitions by key hash and return each key's partition and row count."""
    events = drop_null_keys(read_table(spark, data_dir, "keyed_events"))
    path = new_work_folder(spark, "routed")
    partitioned = write_partitions(
        events, path, Route.KEY_HASH, "event_key", SETTINGS.parallelism
    )
    return partitioned.groupBy("event_key", "partition_no").agg(
        F.count("*").alias("row_count")
    )


def route_exchange_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and bytes that each run shuffles when repartitioning from modulo to block partitions."""
    return compute_exchange_matrix(
        *read_tables(spark, data_dir, "source_events", "bench_runs")
    )


ROUTE_EXCHANGE_MATRIX_SQL = f"""
with {sql.RUNS}, cells as (
    select run_id, {sql.floor_mod("seq", "n")}::int as from_partition,
           {sql.floor_mod(sql.floor_div("seq", "n"), "n")}::int as to_partition,
           count(*) as emissions, sum(coalesce(strlen(payload), 0))::bigint as payload_bytes
    from (select distinct * from source_events) join runs using (run_id) where n >= 1 group by all
)
select *, payload_bytes / nullif(sum(payload_bytes) over (partition by run_id), 0) as byte_share from cells
"""


def _route_emissions(spark: SparkSession, data_dir: str, route: Route) -> DataFrame:
    emissions = read_table(spark, data_dir, "source_events")
    partitioned = write_partitions(
        emissions, new_work_folder(spark, "routed"), route, "seq", SETTINGS.parallelism
    )
    return partitioned.drop("emitted_ms")
