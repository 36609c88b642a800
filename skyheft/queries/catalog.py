"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyheft.queries import (
    errors,
    features,
    flights,
    models,
    streams,
    summaries,
    trajectories,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            trajectories,
            summaries,
            flights,
            features,
            errors,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
