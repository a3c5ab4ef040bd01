"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the source tables.

The queries favour clear correctness over performance: they join every loan to its full history.
The tests validate the Spark jobs against them. A query declares its dependencies in a line of the
form ``-- uses: first, second``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the names of all SQL statements, excluding helpers prefixed with ``_``."""
    return sorted(path.stem for path in SQL_FOLDER.glob("[!_]*.sql"))


def load_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load the statement ``name`` from ``folder``, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
            encoding="utf-8"
        )
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
