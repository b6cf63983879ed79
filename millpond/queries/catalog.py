"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millpond.queries import (
    budgets,
    delivery,
    estimates,
    experiments,
    jobs,
    latency,
    monitors,
    recovery,
    registry,
    retention,
    routing,
    sources,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    experiments,
    sources,
    registry,
    routing,
    retention,
    budgets,
    latency,
    delivery,
    recovery,
    monitors,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
