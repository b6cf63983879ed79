"""Source positions saved in snapshots. A position is the seq from which a restored run resumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.operators.skew import join_lookup

SOURCE_REGION = 0


def get_source_snapshots(snapshot_log: DataFrame) -> DataFrame:
    """Return the source region's completed snapshots with their last saved `position`, which is null if absent."""
    return snapshot_log.filter(
        (F.col("region_no") == SOURCE_REGION) & F.col("completed_ms").isNotNull()
    ).select(
        "run_id",
        "completed_ms",
        "snapshot_id",
        F.try_element_at("next_seqs", F.lit(-1)).alias("position"),
    )


def restore_point() -> Column:
    """Build a sortable struct from a `get_source_snapshots` row. A restart uses the maximum.

    A snapshot with no saved position restarts the source at 0 rather than falling back to an older snapshot.
    """
    return F.struct(
        "completed_ms",
        "snapshot_id",
        F.coalesce("position", F.lit(0)).alias("resume_seq"),
    )


def get_resume_points(snapshot_log: DataFrame) -> DataFrame:
    """Return (run_id, snapshot_id, resume_seq) for each run that has a snapshot to restart from."""
    latest = (
        get_source_snapshots(snapshot_log)
        .groupBy("run_id")
        .agg(F.max(restore_point()).alias("point"))
    )
    return latest.select("run_id", "point.snapshot_id", "point.resume_seq")


def filter_replayable(df: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Return the rows that a restart from `resume_points` would replay, with their run's `resume_seq`."""
    with_resume_seq = join_lookup(
        df, resume_points.select("run_id", "resume_seq"), ["run_id"], "left"
    ).fillna(0, ["resume_seq"])
    return with_resume_seq.filter(F.col("seq") >= F.col("resume_seq"))
