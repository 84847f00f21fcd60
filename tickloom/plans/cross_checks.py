"""Loader for the `.sql` files next to the queries: independent DuckDB reference implementations.

They read the inputs as views of the same names. A `-- uses: a, b` line makes the results of
`a.sql` and `b.sql` available as CTEs with those names.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a single statement from `name`.sql, with its transitive dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for root in (_PLANS_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
