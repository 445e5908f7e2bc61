"""Catalog of predefined queries. Each query is a function that takes a session and a data directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "analyses",
    "incremental",
    "streaming",
    "mining",
    "prediction",
)


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in the given packages (all by default), keyed by name."""
    queries = {}
    for package in packages or PACKAGES:
        module = importlib.import_module(f"staygrid.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and "spark" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries
