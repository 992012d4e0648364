"""Reference implementations of the jobs in plain DuckDB SQL.

Most jobs have a ``<job>.sql`` file next to their code. It defines the expected result without
regard for scalability, and the tests compare it with the job's output. No job runs this SQL. Within
a file, ``$name`` is a placeholder for the query in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


def load_sql_specs() -> dict[str, str]:
    """Return every SQL query in the package, keyed by name, with placeholders resolved."""
    return {
        name: resolve_sql_dependencies(sql) for name, sql in _read_sql_files().items()
    }


def resolve_sql_dependencies(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the query it references."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{resolve_sql_dependencies(_read_sql_files()[match[1]])})",
        sql,
    )


@cache
def _read_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
