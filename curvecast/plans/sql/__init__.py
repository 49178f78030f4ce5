"""Brute-force DuckDB SQL reference implementations of the analyses, over the same tables.

The tests compare the Spark results with these queries. Each file contains one query; its ``-- uses:`` line
lists the files it depends on.
"""

import re
from importlib.resources import files


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _read(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def has_sql_file(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement from ``<name>.sql``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read(cte_name)})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
