"""Discover the library's ready-to-run queries in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

import coursetrail


def discover_queries() -> dict[str, Callable]:
    """Return public query functions by name, excluding the separately tested corpus queries."""
    queries = {}
    for path in sorted(Path(coursetrail.__file__).parent.glob("*/queries.py")):
        if path.parent.name != "llm":
            module = importlib.import_module(f"coursetrail.{path.parent.name}.queries")
            members = inspect.getmembers(module, inspect.isfunction)
            queries |= {
                name: func
                for name, func in members
                if func.__module__ == module.__name__ and name[0] != "_"
            }
    return queries
