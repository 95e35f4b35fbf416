"""Lookup of built-in queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import (
    evaluation,
    features,
    insights,
    loading,
    modelling,
    scoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            features,
            insights,
            modelling,
            scoring,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }
