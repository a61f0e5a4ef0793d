"""Look up the standard reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outlay.queries import (
    catalog,
    execution,
    loading,
    models,
    per_capita,
    quality,
    reporting,
    shares,
    streams,
    subfunctions,
    unprocessed,
)

Report = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    loading,
    reporting,
    catalog,
    quality,
    execution,
    unprocessed,
    per_capita,
    shares,
    subfunctions,
    streams,
    models,
)


def standard_reports() -> dict[str, Report]:
    """Return the public functions defined in the topic modules, keyed by name, in module order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
