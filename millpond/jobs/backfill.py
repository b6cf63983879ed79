"""Backfill latency records from a stored emission log without rerunning the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.records import format_record, to_wire_latency
from millpond.operators.skew import join_lookup
from millpond.plans.runs import resolve_run_settings
from millpond.storage.topics import build_keyless_record, topic_folder_name
from millpond.storage.workspace import materialize, write_table


def backfill_records(
    emissions_df: DataFrame, bench_runs_df: DataFrame, path: str
) -> DataFrame:
    """Write one record per row to `path`, partitioned by topic. Latency is relative to the run's last emission."""
    run_clocks_df = emissions_df.groupBy("run_id").agg(
        F.max("emitted_ms").alias("clock_ms")
    )
    settings_df = resolve_run_settings(
        run_clocks_df.join(bench_runs_df, "run_id", "left")
    )
    runs_df = materialize(
        settings_df.select(
            "run_id",
            "clock_ms",
            "topic",
            topic_folder_name(F.col("topic")).alias("folder"),
        )
    )
    records_df = (
        join_lookup(emissions_df, runs_df, ["run_id"])
        .select(
            "run_id",
            "seq",
            "topic",
            "folder",
            (F.col("clock_ms") - F.col("emitted_ms")).alias("latency_ms"),
        )
        .withColumn("latency", to_wire_latency("latency_ms"))
        .withColumns(
            build_keyless_record(F.col("topic"), format_record("seq", "latency"))
        )
    )
    return write_table(records_df, path, "folder").drop("folder")
