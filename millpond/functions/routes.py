"""Strategies for assigning events to partitions."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.integers import floor_div


class Route(str, Enum):
    """Maps column values to n partitions. Every strategy returns 0 to n-1, even for negative values."""

    MODULO = "modulo"
    """Assign consecutive values round-robin: value mod n."""

    BLOCK = "block"
    """Assign blocks of n consecutive values round-robin: floor(value / n) mod n."""

    KEY_HASH = "key_hash"
    """Partition by hash, so equal values share a partition."""

    def partition(self, value: Column | str, num_partitions: Column | int) -> Column:
        """Return the partition number for `value`. `num_partitions` may be a column, so it can vary by run."""
        if isinstance(num_partitions, int) and num_partitions < 1:
            raise ValueError(
                f"a route needs at least one partition, got {num_partitions}"
            )
        if self is Route.BLOCK:
            value = floor_div(value, num_partitions)
        elif self is Route.KEY_HASH:
            value = F.xxhash64(value)
        return F.pmod(value, F.lit(num_partitions)).cast("int")
