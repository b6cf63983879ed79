"""Job settings, validated before the job starts."""

from __future__ import annotations

import re
from dataclasses import dataclass

from millpond.plans.chain import STAGE_NAMES, STAGE_REGIONS, Stage, build_chain

# Defaults for unspecified settings.
DEFAULT_TOPIC = "test"
DEFAULT_STATESIZE = 0
DEFAULT_STATERATIO = "20,20,20,20,20"
DEFAULT_PARALLELISM = 1

# State is budgeted in units of 1024 entries, and a stage's unit count is a 32-bit integer.
ENTRIES_PER_UNIT = 1024
MAX_UNITS = 2_147_483_647

RATIO_PATTERN = r"[0-9]+(\.[0-9]+)?"


class InvalidSettings(ValueError):
    """Raised when job settings fail validation."""


@dataclass(frozen=True)
class JobSettings:
    """Validated settings for a single job.

    Attributes:
        topic: Output topic for published records.
        sg: Region mode. 1 splits the job into two snapshot regions and 2 into three; other values use one region.
        rps: Maximum input rows per second, or None for no rate limit.
        statesize: Total state budget across all five stages, in units of 1024 entries per buffer.
        stateratio: Comma-separated percentages of the budget, one per stage. They need not sum to 100, and values
            after the fifth are ignored.
        parallelism: Number of partitions per run and stage, each with its own buffer.
    """

    topic: str = DEFAULT_TOPIC
    sg: int = 0
    rps: int | None = None
    statesize: int = DEFAULT_STATESIZE
    stateratio: str = DEFAULT_STATERATIO
    parallelism: int = DEFAULT_PARALLELISM

    def __post_init__(self) -> None:
        _validate_int("statesize", self.statesize, at_least=0)
        _validate_int("parallelism", self.parallelism, at_least=1)
        if self.rps is not None:
            _validate_int("rps", self.rps, at_least=1)
        parse_ratios(self.stateratio)

    @property
    def region_mode(self) -> int:
        """`sg` normalized to 0, 1 or 2."""
        return self.sg if self.sg in STAGE_REGIONS else 0

    @property
    def capacities(self) -> tuple[int, ...]:
        """Buffer capacity of each stage, in entries."""
        return tuple(
            stage_units(ratio, self.statesize) * ENTRIES_PER_UNIT
            for ratio in parse_ratios(self.stateratio)
        )

    @property
    def stages(self) -> tuple[Stage, ...]:
        return build_chain(self.capacities, self.sg)


def parse_ratios(stateratio: str) -> tuple[float, ...]:
    """Parse and validate the first five percentages in a comma-separated string."""
    tokens = [token.strip(" ") for token in stateratio.split(",")][: len(STAGE_NAMES)]
    if len(tokens) < len(STAGE_NAMES):
        raise InvalidSettings(
            f"stateratio needs {len(STAGE_NAMES)} percentages, got {stateratio!r}"
        )
    for token in tokens:
        if not re.fullmatch(RATIO_PATTERN, token):
            raise InvalidSettings(
                f"stateratio holds {token!r}, which is not a plain number of 0 or more"
            )
    return tuple(float(token) for token in tokens)


def stage_units(ratio: float, statesize: int) -> int:
    """Return a stage's share of the state budget, in units.

    The result is computed in double precision and truncated, so 29 percent of 100 is 28.
    """
    return int(min(ratio / 100.0 * statesize, MAX_UNITS)) if statesize else 0


def _validate_int(name: str, value: object, at_least: int) -> None:
    if not isinstance(value, int) or value < at_least:
        raise InvalidSettings(
            f"{name} must be a whole number of {at_least} or more, got {value!r}"
        )
