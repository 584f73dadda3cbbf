"""Look up the library's queries by name, and the reference SQL that some are tested against.

A *query* is a public function in one of the ``queries`` modules. It takes a session and a data
directory, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "maintenance",
    "audits",
    "reports",
    "streaming",
    "graph",
    "estimates",
    "learning",
)

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [
        import_module(f"shelfmark.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for ``query``, or None if it has none.

    The SQL references tables by name and is read from ``sql/<name>.sql`` next to the query's module.
    Each ``-- include <path>`` line is replaced with the contents of that library file.
    """
    path = "/".join(
        [*query.__module__.split(".")[1:-1], "sql", f"{query.__name__}.sql"]
    )
    return (
        _read_sql(path)
        if resources.files("shelfmark").joinpath(path).is_file()
        else None
    )


def _read_sql(path: str) -> str:
    text = resources.files("shelfmark").joinpath(path).read_text("utf-8")
    return _INCLUDE.sub(lambda match: _read_sql(match[1]), text)
