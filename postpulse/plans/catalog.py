"""Look up jobs and their equivalent SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import (
    areas,
    dashboard,
    ingest,
    learning,
    live_trends,
    maps,
    monitoring,
    network,
    posts,
    sentiment,
    trends,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    posts,
    trends,
    live_trends,
    sentiment,
    maps,
    areas,
    network,
    learning,
    monitoring,
    dashboard,
)

_SQL_DIR = resources.files("postpulse.plans") / "sql"


def get_jobs() -> dict[str, Job]:
    """Return all built-in jobs (the public functions defined in `MODULES`), keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the job has an equivalent SQL query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_equivalent_sql(name: str) -> str:
    """Return a single DuckDB query that produces the same rows as the job.

    The query reads from views named after the input tables. Each SQL file declares its
    dependencies on `sql/shared` views in a `-- uses: a, b` line, and these are inlined as CTEs.
    Some views have variants: `texts.posts` and `texts.reviews` both define the view `texts`.
    """
    views: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> str:
        for line in re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE):
            for view in line.split(", "):
                if view not in views:
                    views[view] = resolve_dependencies(
                        (_SQL_DIR / "shared" / f"{view}.sql").read_text("utf-8")
                    )
        return statement

    body = resolve_dependencies((_SQL_DIR / f"{name}.sql").read_text("utf-8"))
    if not views:
        return body
    ctes = ",\n".join(
        f"{view.split('.')[0]} AS (\n{sql})" for view, sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
