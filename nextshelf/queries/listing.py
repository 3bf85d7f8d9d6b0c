"""Discover the available queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextshelf.queries import (
    factors,
    fitting,
    ids,
    log,
    profiling,
    quality,
    recommending,
    searching,
    splitting,
    streams,
)

TOPICS = (
    log,
    splitting,
    profiling,
    ids,
    factors,
    fitting,
    recommending,
    searching,
    quality,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public ``(spark, data_dir)`` function in the query modules, keyed by name."""
    return {
        name: func
        for module in TOPICS
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
