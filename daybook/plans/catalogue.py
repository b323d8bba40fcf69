"""Catalogue of predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook import plans
from daybook.clock import RUN_AT

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(run_at: datetime = RUN_AT) -> dict[str, Query]:
    """Return the public functions of each topic's ``queries`` module by name, binding ``run_at`` where accepted."""
    topics = (
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{topic}.queries") for topic in topics
    )
    return {
        name: (
            partial(query, run_at=run_at)
            if "run_at" in inspect.signature(query).parameters
            else query
        )
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
