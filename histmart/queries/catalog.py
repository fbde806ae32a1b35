"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from histmart.queries import (
    dimensions,
    estimates,
    exchange,
    history,
    mart,
    quality,
    reports,
    steps,
    timelines,
)

MODULES = (
    history,
    mart,
    dimensions,
    quality,
    timelines,
    reports,
    estimates,
    exchange,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
