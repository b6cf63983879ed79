"""Column-expression equivalents of the `JobSettings` rules, applied to a table of logged runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.records import matches_fully
from millpond.plans.chain import STAGE_NAMES, STAGE_REGIONS, STAGE_ROUTES
from millpond.plans.settings import (
    DEFAULT_PARALLELISM,
    DEFAULT_STATERATIO,
    DEFAULT_STATESIZE,
    DEFAULT_TOPIC,
    ENTRIES_PER_UNIT,
    MAX_UNITS,
    RATIO_PATTERN,
)


def resolve_run_settings(bench_runs: DataFrame) -> DataFrame:
    """Fill null settings with their defaults and add a `region_mode` column (0, 1 or 2)."""
    return bench_runs.withColumns(
        {
            "topic": F.coalesce("topic", F.lit(DEFAULT_TOPIC)),
            "statesize": F.coalesce("statesize", F.lit(DEFAULT_STATESIZE)),
            "stateratio": F.coalesce("stateratio", F.lit(DEFAULT_STATERATIO)),
            "parallelism": F.coalesce("parallelism", F.lit(DEFAULT_PARALLELISM)),
            "region_mode": F.when(
                F.col("sg").isin(*STAGE_REGIONS), F.col("sg")
            ).otherwise(0),
        }
    )


def get_routable_runs(bench_runs: DataFrame) -> DataFrame:
    """(run_id, parallelism) of the runs that have at least one partition to route to."""
    return (
        resolve_run_settings(bench_runs)
        .filter(F.col("parallelism") >= 1)
        .select("run_id", "parallelism")
    )


def get_rejected_runs(bench_runs: DataFrame) -> DataFrame:
    """Return runs that fail validation, with their original settings and a rejection `reason`."""
    reasons = resolve_run_settings(bench_runs).select(
        "run_id", _rejection_reason().alias("reason")
    )
    return bench_runs.join(reasons.filter(F.col("reason").isNotNull()), "run_id")


def get_unlisted_runs(emissions: DataFrame, bench_runs: DataFrame) -> DataFrame:
    """Return (run_id, reason) for runs that emitted events but are missing from `bench_runs`."""
    unlisted_runs = (
        emissions.select("run_id").distinct().join(bench_runs, "run_id", "left_anti")
    )
    return unlisted_runs.withColumn("reason", F.lit("run is not listed"))


def get_accepted_runs(bench_runs: DataFrame) -> DataFrame:
    """Return the runs not rejected by `get_rejected_runs`, with defaults applied."""
    return resolve_run_settings(bench_runs).filter(_rejection_reason().isNull())


def compute_stage_budgets(bench_runs: DataFrame) -> DataFrame:
    """Compute each stage's route, region, units and capacity, returning five rows per run.

    If a run's ratios or state size are invalid, `valid` is false and `units` and `capacity` are null.
    """
    stage_structs = [
        F.struct(
            F.lit(name).alias("stage"),
            F.lit(route.value).alias("route"),
            F.get("ratios", index).try_cast("double").alias("ratio"),
        )
        for index, (name, route) in enumerate(zip(STAGE_NAMES, STAGE_ROUTES))
    ]
    raw_units = F.nanvl(F.col("ratio") / 100.0 * F.col("statesize"), F.lit(0.0))
    units = F.when(
        F.col("valid"), F.least(raw_units, F.lit(float(MAX_UNITS))).cast("long")
    )
    return (
        resolve_run_settings(bench_runs)
        .withColumns({"valid": _budget_error().isNull(), "ratios": _split_ratios()})
        .select(
            "run_id",
            "region_mode",
            "statesize",
            "valid",
            F.inline(F.array(*stage_structs)),
        )
        .select(
            "run_id",
            "stage",
            "route",
            "valid",
            units.alias("units"),
            (units * ENTRIES_PER_UNIT).alias("capacity"),
            region_for_stage(F.col("stage"), F.col("region_mode")).alias("region_no"),
        )
    )


def region_for_stage(stage_name: Column, region_mode: Column) -> Column:
    """Map a stage name to its snapshot region. Unknown modes fall back to a single region."""
    region = F.lit(0)
    for mode, regions in STAGE_REGIONS.items():
        region = F.when(
            region_mode == mode, _lookup_by_stage(stage_name, regions)
        ).otherwise(region)
    return region


def _lookup_by_stage(stage_name: Column, values: Sequence[int]) -> Column:
    return F.create_map(
        *(F.lit(item) for pair in zip(STAGE_NAMES, values) for item in pair)
    )[stage_name]


def _split_ratios() -> Column:
    return F.transform(
        F.slice(F.split("stateratio", ","), 1, len(STAGE_NAMES)),
        lambda token: F.trim(token),
    )


def _budget_error() -> Column:
    tokens = _split_ratios()
    return (
        F.when(F.size(tokens) < len(STAGE_NAMES), "fewer than five ratios")
        .when(
            ~F.forall(tokens, lambda token: matches_fully(token, RATIO_PATTERN)),
            "ratio is not a plain number",
        )
        .when(F.col("statesize") < 0, "negative statesize")
    )


def _rejection_reason() -> Column:
    return F.coalesce(
        _budget_error(), F.when(F.col("parallelism") < 1, "parallelism below 1")
    )
