"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staycast.plans import (
    experiments,
    features,
    history,
    profiling,
    quality,
    requests,
    sampling,
    scoring,
    steps,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    features,
    steps,
    history,
    profiling,
    sampling,
    training,
    experiments,
    scoring,
    requests,
)


def available_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
