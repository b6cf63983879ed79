"""Topology of the five-stage retention chain: routes (partition strategies), capacities and snapshot regions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.routes import Route

# Stage names, routes and snapshot regions (per region mode), in chain order.
STAGE_NAMES = ("stateful1", "stateful2", "stateful3", "stateful4", "stateful5")
STAGE_ROUTES = (Route.MODULO, Route.MODULO, Route.BLOCK, Route.BLOCK, Route.MODULO)
STAGE_REGIONS = {0: (0, 0, 0, 0, 0), 1: (0, 0, 1, 1, 1), 2: (0, 0, 1, 1, 2)}

CHAIN_ROUTES = tuple(dict.fromkeys(STAGE_ROUTES))


@dataclass(frozen=True)
class Stage:
    """A chain stage that forwards events unchanged and retains the latest `capacity` events per buffer."""

    name: str
    route: Route
    capacity: int
    region_no: int = 0


def build_chain(capacities: Sequence[int], region_mode: int = 0) -> tuple[Stage, ...]:
    """Build the five stages with the given capacities. `region_mode` 1 splits them into two regions, 2 into three."""
    if len(capacities) != len(STAGE_NAMES) or min(capacities) < 0:
        raise ValueError(
            f"the chain needs {len(STAGE_NAMES)} capacities, none negative, got {list(capacities)}"
        )
    regions = STAGE_REGIONS.get(region_mode, STAGE_REGIONS[0])
    return tuple(map(Stage, STAGE_NAMES, STAGE_ROUTES, capacities, regions))


def group_by_region(stages: Sequence[Stage]) -> list[tuple[Stage, ...]]:
    """Group the stages by snapshot region, upstream first."""
    return [
        tuple(group) for _, group in groupby(stages, key=lambda stage: stage.region_no)
    ]


def largest_stage_per_route(stages: Sequence[Stage]) -> list[Stage]:
    """Return the stage with the largest capacity for each route.

    Stages with the same route see the same events in the same partitions. Each smaller buffer is therefore a
    suffix of the largest one, so the stages can share a single buffer.
    """
    return [
        max(group, key=lambda stage: stage.capacity)
        for group in _group_by_route(stages).values()
    ]


def explode_stages(stages: Sequence[Stage]) -> Column:
    """Return a generator column that produces one (stage, capacity) row per stage."""
    return F.inline(_stages_to_array(stages))


def explode_stages_for_route(stages: Sequence[Stage]) -> Column:
    """Return a generator column that produces one (stage, capacity) row per stage matching the row's `route`."""
    pairs = (
        (F.lit(route.value), _stages_to_array(group))
        for route, group in _group_by_route(stages).items()
    )
    return F.inline(
        F.create_map(*(item for pair in pairs for item in pair))[F.col("route")]
    )


def _group_by_route(stages: Sequence[Stage]) -> dict[Route, list[Stage]]:
    return {
        stage.route: [other for other in stages if other.route is stage.route]
        for stage in stages
    }


def _stages_to_array(stages: Sequence[Stage]) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(s.name).alias("stage"),
                F.lit(s.capacity).cast("long").alias("capacity"),
            )
            for s in stages
        )
    )
