"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans import (
    history_analysis,
    history_files,
    ingestion,
    models,
    monitoring,
    preparation,
    stations,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    monitoring,
    stations,
    summaries,
    history_files,
    history_analysis,
    preparation,
    models,
    streams,
)

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
