"""DuckDB SQL reference queries for validating each job's output on small datasets.

The queries are stored in the ``sql`` folder next to the jobs. A first line of ``-- uses: a, b``
declares dependencies on other queries, which are included as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by query name."""
    roots = (_PACKAGE_DIR, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def load_sql_statement(name: str, *extra_roots: Path) -> str:
    """Return the named query with its transitive dependencies included as CTEs."""
    files = find_sql_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        header = re.match(r"-- uses: (.*)", sql)
        for dependency in header[1].split(", ") if header else ():
            add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
