"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearline.plans import (
    alerting,
    anomalies,
    evaluation,
    features,
    ingestion,
    monitoring,
    scoring,
    streams,
    training,
    windows,
)

MODULES = (
    ingestion,
    windows,
    features,
    training,
    scoring,
    evaluation,
    anomalies,
    alerting,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
