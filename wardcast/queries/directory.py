"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.queries import (
    alerts,
    bands,
    deliveries,
    feeds,
    forecasts,
    runs,
    series,
    subscribers,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        feeds,
        series,
        forecasts,
        bands,
        runs,
        subscribers,
        alerts,
        deliveries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and not name.endswith("_sql")
}
