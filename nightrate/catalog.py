"""Registry of the named queries that can be run on a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from nightrate.analytics import queries as analytics
from nightrate.dashboard import queries as dashboard
from nightrate.preparation import queries as preparation
from nightrate.refresh import full_refresh_with_restart
from nightrate.scoring import queries as scoring
from nightrate.streaming import queries as streaming
from nightrate.training import queries as training

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, plus `full_refresh_with_restart`, keyed by name."""
    modules = (preparation, analytics, dashboard, training, scoring, streaming)
    queries = [query for module in modules for query in _get_public_functions(module)]
    return {query.__name__: query for query in (*queries, full_refresh_with_restart)}


def _get_public_functions(module: ModuleType) -> list[Query]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]
