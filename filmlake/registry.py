"""Query registry built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = [
    "model",
    "quality",
    "plans",
    "analysis",
    "streaming",
    "network",
    "learning",
]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name. Each takes a session and a source directory; other parameters are optional."""
    modules = [
        import_module(f"filmlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
