"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements favour clarity over efficiency: they generate every pair and sort entire groups.
A file's first line may be `-- uses: a, b`, which includes those files as CTEs.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str, search_dirs: Sequence[Path] = (SQL_DIR,)) -> bool:
    """Return whether a SQL file exists for the named query."""
    return any((sql_dir / f"{name}.sql").exists() for sql_dir in search_dirs)


def load_statement(name: str, search_dirs: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build the full SQL for `name`, using the first match in `search_dirs` for each file."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [sql_dir / f"{cte_name}.sql" for sql_dir in search_dirs]
        sql = next((path for path in paths if path.exists()), paths[0]).read_text()
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
