"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tipforge.queries import (
    cleaning,
    drift,
    explanations,
    feature_tables,
    fitting,
    full_runs,
    ingestion,
    model_choice,
    preparation,
    profiling,
    quality,
    runs,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order. Every public function defined in these modules is a query.
_MODULES = (
    ingestion,
    quality,
    cleaning,
    profiling,
    feature_tables,
    preparation,
    fitting,
    model_choice,
    runs,
    scoring,
    explanations,
    drift,
    streams,
    full_runs,
)


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
