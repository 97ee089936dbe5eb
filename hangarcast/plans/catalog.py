"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hangarcast.plans import (
    batch,
    labels,
    monitoring,
    quality,
    sensors,
    steps,
    streams,
    training,
    upkeep,
)

QUERY_MODULES = (
    batch,
    labels,
    sensors,
    quality,
    training,
    monitoring,
    upkeep,
    streams,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
