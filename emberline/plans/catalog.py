"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import (
    approximate,
    classification,
    exploration,
    exports,
    feed,
    geography,
    live,
    preparation,
    sampling,
    stages,
    triage,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    exports,
    preparation,
    exploration,
    sampling,
    triage,
    zones,
    classification,
    geography,
    feed,
    approximate,
    live,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
