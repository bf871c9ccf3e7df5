"""DuckDB reference queries that compute each job's expected output from the source tables.

Each query is named after its job and stored in the `sql` directory next to the job's module. The
queries are written for correctness, not performance, and tests compare job output against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def build_expected_sql(job: Callable) -> str:
    """Return the job's reference query, prefixed with the shared CTEs it depends on."""
    query = (
        Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    ).read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_definitions(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_definitions(query: str) -> dict[str, str]:
    """Recursively collect the shared CTEs a query references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        path = _SQL_DIR / f"{name}.sql"
        if path.exists():
            sql = path.read_text()
            ctes |= {**_resolve_definitions(sql), name: sql}
    return ctes
