"""Registry of plans by name, and their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from jobscope.plans import (
    answering,
    jobs,
    lineage,
    lookups,
    models,
    reports,
    runs,
    staging,
    streams,
    tasks,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        lookups,
        reports,
        answering,
        jobs,
        runs,
        tasks,
        lineage,
        streams,
        models,
        staging,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files(__package__) / "sql"


def get_sql_definition(plan: Plan) -> str | None:
    """Return the plan's reference DuckDB query over the input tables, or None if it has none."""
    return (
        _expand_sql_template(plan.__name__)
        if (_SQL_DIR / f"{plan.__name__}.sql").is_file()
        else None
    )


def _expand_sql_template(name: str) -> str:
    """Read `<name>.sql` and recursively replace each `{{other}}` placeholder with that file as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{_expand_sql_template(match[1])})",
        template,
    )
