"""DuckDB reference SQL for testing query results against a second engine.

A query's SQL is stored at `sql/<query name>.sql` in its package and expects a UTC connection. Within a file,
`{{package/name argument}}` includes another file, substituting the optional argument for `$1`.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+) ?([^{}]*)\}\}")


def crosscheck_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if the query has no SQL equivalent."""
    package = query.__module__.removeprefix(f"{__package__}.").partition(".")[0]
    file = _sql_file(package, query.__name__)
    return expand_includes(file.read_text(encoding="utf-8")) if file.is_file() else None


def expand_includes(sql: str) -> str:
    """Expand all include directives in the SQL, including nested ones."""
    while _INCLUDE.search(sql):
        sql = _INCLUDE.sub(lambda match: _read_include(*match.groups()), sql)
    return sql


def _read_include(package: str, name: str, argument: str) -> str:
    return (
        _sql_file(package, name)
        .read_text(encoding="utf-8")
        .strip()
        .replace("$1", argument)
    )


def _sql_file(package: str, name: str):
    return files(__package__) / package / "sql" / f"{name}.sql"
