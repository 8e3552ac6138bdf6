"""Build the reference SQL queries used to cross-check job results.

Each ``.sql`` file is a DuckDB query over the extracts, which are registered as views of the same name.
A ``-- uses: a, b`` directive inlines ``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
"""

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent.parent


def load_crosscheck_sql(name: str, *extra_roots: Path) -> str:
    """Load ``<name>.sql`` with its dependencies inlined as CTEs, searching this package and ``extra_roots``."""
    sql_paths = {
        path.stem: path
        for root in (PACKAGE_ROOT, *extra_roots)
        for path in root.rglob("*.sql")
    }

    def build_query(stem: str) -> str:
        sql = sql_paths[stem].read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        if not uses_match:
            return sql
        ctes = ",\n".join(
            f"{dependency} AS (\n{build_query(dependency)})"
            for dependency in uses_match[1].split(", ")
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

    return build_query(name)
