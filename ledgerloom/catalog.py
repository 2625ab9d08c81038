"""Entry point registry. Each takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = (
    "sources",
    "warehouse",
    "plans",
    "streaming",
    "scoring",
    "growth",
    "anomalies",
    "similarity",
    "exploration",
    "measures",
    "serving",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"ledgerloom.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the entry points of all packages, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
