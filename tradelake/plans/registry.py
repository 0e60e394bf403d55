"""Registry of named queries, discovered by function signature."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tradelake.plans import audits, estimates, files, reports

Query = Callable[..., DataFrame]


def _discover_queries(param_name: str, *modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", param_name]
    }


def get_analysis_queries() -> dict[str, Query]:
    """Return the queries that take a session and either a lake or a snapshot directory, keyed by name."""
    return _discover_queries("source", reports, audits, estimates)
