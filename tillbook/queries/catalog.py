"""Query discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    customers,
    estimates,
    exports,
    lake,
    predictions,
    products,
    quality,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    exports,
    sales,
    products,
    customers,
    quality,
    lake,
    streams,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
