"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careledger.queries import (
    evaluation,
    exploration,
    ingestion,
    modelling,
    monitoring,
    reporting,
    serving,
    streams,
)

QUERY_MODULES = (
    ingestion,
    reporting,
    exploration,
    modelling,
    evaluation,
    serving,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
