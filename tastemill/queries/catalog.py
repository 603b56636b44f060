"""Registry of the standard queries and their reference SQL, where available."""

import inspect

from tastemill.queries import (
    documents,
    evaluation,
    exchange,
    live,
    loading,
    recommendations,
    search,
    statistics,
    training,
)

QUERIES = {
    name: member
    for module in (
        loading,
        documents,
        search,
        exchange,
        statistics,
        training,
        evaluation,
        recommendations,
        live,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
