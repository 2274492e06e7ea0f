"""Reference SQL definitions of the job outputs, run in DuckDB against the warehouse tables.

The queries live in each package's ``sql`` directory, use the dates in :mod:`parkpulse.defaults`,
and favor clear correctness over speed. The tests compare every job with its reference query.
A ``$name`` placeholder expands to the query of that name, as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining its dependencies as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
