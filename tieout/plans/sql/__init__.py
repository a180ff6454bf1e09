"""DuckDB SQL reference implementations of the jobs. Tests compare each job's output against them.

A query file declares its dependencies with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql`` with its transitive dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, path: Path) -> None:
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency, _SQL_DIR / f"{dependency}.sql")
        ctes.setdefault(cte_name, sql)

    add_cte(name, sql_dir / f"{name}.sql")
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_query(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()
