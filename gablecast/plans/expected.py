"""DuckDB reference SQL for expected query results, kept in ``sql`` directories beside the queries.

Statements read each table through a view of the same name. Shared CTEs live in ``sql/steps`` and
are included by name with a ``-- uses: a, b`` directive on the first line of a file.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SQL_STEPS_DIR = _PACKAGE_DIR / "plans" / "sql" / "steps"


def find_query_sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def expected_sql(query_name: str) -> str:
    """Return a query's reference SQL, including the CTEs it depends on."""
    statement = find_query_sql_files()[query_name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_sql_steps(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_sql_steps(statement: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    uses_match = re.match(r"-- uses: (.*)", statement)
    for name in uses_match[1].split(", ") if uses_match else ():
        sql = (_SQL_STEPS_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= {**_resolve_sql_steps(sql), name: sql}
    return ctes
