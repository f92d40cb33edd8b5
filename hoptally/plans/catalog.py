"""Catalog for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans import (
    archive,
    audience,
    cleaning,
    counters,
    feed,
    graph,
    links,
    live,
    models,
    monitors,
    serving,
    sketches,
    snapshots,
    traffic,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_CORE = (archive, cleaning, counters, windows, live, snapshots, serving)
_ANALYSES = (feed, monitors, traffic, audience, links, sketches, graph, models)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_CORE, *_ANALYSES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the equivalent SQL for a query, or None if it has no SQL definition."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
