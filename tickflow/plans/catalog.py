"""Discovery of named queries and their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from tickflow.plans.dashboard import queries as dashboard
from tickflow.plans.learning import queries as learning
from tickflow.plans.log import queries as log
from tickflow.plans.market import queries as market
from tickflow.plans.monitoring import queries as monitoring
from tickflow.plans.producer import queries as producer
from tickflow.plans.series import queries as series
from tickflow.plans.streams import queries as streams
from tickflow.plans.upkeep import queries as upkeep

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    producer,
    streams,
    dashboard,
    monitoring,
    log,
    upkeep,
    series,
    market,
    learning,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, in definition order, excluding imports."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_public_functions(module).items()
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query`` with default parameters, or None if there is none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = files(package) / f"{query.__name__}.sql"
    return (
        _expand_subqueries(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _expand_subqueries(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the subquery in ``shared/<name>.sql``."""

    def load_subquery(match: re.Match) -> str:
        sql_file = files(__package__) / "shared" / f"{match[1]}.sql"
        return f"(\n{_expand_subqueries(sql_file.read_text('utf-8'))})"

    return re.sub(r"\$\{(\w+)\}", load_subquery, sql)
