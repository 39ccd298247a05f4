"""Reference SQL for job outputs, written for DuckDB over views named after the input tables.

The queries favour readability over performance, and serve as documentation and as test oracles.
Each file in ``sql/`` contains one ``SELECT``. A ``-- uses:`` line lists the files it depends on.
``{{name}}`` inlines another file's full statement, so it picks up tables redefined in the enclosing query.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def sql_definition(name: str) -> str:
    """Return the named statement, with its dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = _INCLUDE_PATTERN.sub(
                lambda match: f"({sql_definition(match[1])})", sql
            )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
