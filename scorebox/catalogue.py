"""Registry of named queries that run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from scorebox.analytics import queries as analytics
from scorebox.drilldown import checks, dashboard, transform
from scorebox.identity import queries as identity
from scorebox.learning import queries as learning
from scorebox.model import queries as model
from scorebox.plans import queries as plans
from scorebox.quality import queries as quality
from scorebox.ratings import queries as ratings


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all of the library's ``(spark, data_dir)`` query functions, keyed by name."""
    return discover_queries(
        analytics,
        model,
        quality,
        plans,
        ratings,
        identity,
        learning,
        transform,
        dashboard,
        checks,
    )
