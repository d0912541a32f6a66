"""Registry of the standard queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmate.queries import (
    estimates,
    graphs,
    item_similarity,
    maintenance,
    matrices,
    models,
    patterns,
    preferences,
    recommendations,
    related,
    streams,
)

_MODULES = (
    preferences,
    item_similarity,
    matrices,
    patterns,
    related,
    recommendations,
    maintenance,
    streams,
    graphs,
    estimates,
    models,
)

STANDARD_RUNS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "sf_dir" in inspect.signature(function).parameters
}
