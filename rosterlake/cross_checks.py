"""DuckDB reference queries for the jobs, stored in ``sql/`` directories next to the job code.

The queries are straightforward implementations independent of the jobs' techniques, so tests can compare results.
A query named after a job returns that job's expected output. A ``$name`` placeholder references another query.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load and expand the named statement, ready to run against views named after the input tables."""
    return expand_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the referenced statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
