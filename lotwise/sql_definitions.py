"""Reference DuckDB queries that define each job's expected output.

The queries favour readability over scalability, and the tests validate the Spark jobs against them. Each is stored in
a `sql` directory next to the job's code. `{{name}}` inlines another job's query, or a shared one from `sql/steps`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def sql_definition(name: str) -> str:
    """Return a self-contained query over the input tables for the job or shared step `name`."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
