"""Predefined queries over a data folder that contains the input tables as ``<table>.parquet``.

Each query is a function of ``(spark, data_dir)``. Queries that write data also accept an ``output``
folder, which defaults to a new one in the shared folder. Most queries have a ``.sql`` file with a
naive DuckDB reference implementation; the tests check that both return the same result.
"""

import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "collection",
    "files",
    "cleaning",
    "reports",
    "upkeep",
    "quality",
    "prices",
    "live",
    "learning",
)

_DEPENDENCY_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)

# DuckDB's shorthand character classes match only ASCII, so expand them to Unicode equivalents.
_UNICODE_CLASSES = {r"\s": r"[\pZ\t-\r\x85]", r"\d": r"\p{Nd}", r"\w": r"[\pL\pN_]"}


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of all topics, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str | None:
    """Return a query as one DuckDB statement over the input tables, or None if it has no SQL."""
    if name not in _load_sql_statements():
        return None
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    for shorthand, unicode_class in _UNICODE_CLASSES.items():
        sql = sql.replace(shorthand, unicode_class)
    return sql


@cache
def _load_sql_statements() -> dict[str, str]:
    files = (
        file
        for topic in TOPICS
        for file in (resources.files(__name__) / topic).iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = _DEPENDENCY_PATTERN.search(_load_sql_statements()[name])
    dependencies = (
        [
            dep
            for direct_dep in match[1].split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))
