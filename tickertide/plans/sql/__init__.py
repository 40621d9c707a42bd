"""Independent DuckDB SQL implementations of the queries, used as a reference in tests.

Each file contains one SELECT over the input tables. A ``-- uses: a, b`` directive makes other files
available as CTEs of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

# Queries that expect ``posts`` to contain every post version from the archive and the feed.
EVERY_VERSION_SQL_DIR = Path(__file__).parent / "every_version"

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build the full SQL statement for a query, with its dependencies defined first as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path for directory in search_dirs for path in directory.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
