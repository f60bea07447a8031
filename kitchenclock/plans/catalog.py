"""Look up the predefined queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "report",
    "steps",
    "current",
    "open_time",
    "quality",
    "history",
    "identity",
    "stored",
    "streams",
    "learned",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_files() -> dict[str, Traversable]:
    sql_dirs = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def load_duckdb_sql(name: str) -> str:
    """Load a query's DuckDB SQL over the input tables, recursively inlining ``${other}`` references as subqueries."""
    sql_files = get_sql_files()

    def expand(query_name: str) -> str:
        template = sql_files[query_name].read_text(encoding="utf-8")
        return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", template)

    return expand(name)
