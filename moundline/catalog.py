"""Registry of the library's queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moundline.games import queries as games
from moundline.models import queries as models
from moundline.pitching import queries as pitching
from moundline.plans import queries as plans
from moundline.streaming import queries as streaming

type Query = Callable[[SparkSession, str], DataFrame]


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable[..., Any]]:
    """Return the modules' public functions by name, in definition order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


QUERIES: dict[str, Query] = collect_public_functions(
    plans, games, pitching, models, streaming
)
