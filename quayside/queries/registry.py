"""Registry for looking up the built-in queries and their expected-result SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    analytics,
    landed_files,
    loads,
    models,
    recovery,
    streams,
    tables,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    recovery,
    streams,
    landed_files,
    validation,
    tables,
    analytics,
    models,
)
_SQL_FOLDER = files("quayside.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_expected_sql(query_name: str) -> bool:
    """Return whether a SQL file defines the expected result of ``query_name``."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def load_expected_sql(query_name: str) -> str:
    """Load the DuckDB SQL for the expected result of ``query_name``, over views named after the data folder's tables."""
    shared_sql, query_sql = (
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
        for name in ("shared_steps", query_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
