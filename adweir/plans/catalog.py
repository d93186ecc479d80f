"""Discover the predefined runs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adweir.plans import live, loading, privacy, quality, reporting, steps, upkeep


def discover_runs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan modules, keyed by name in definition order."""
    return {
        name: function
        for module in (loading, quality, privacy, live, upkeep, reporting, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
