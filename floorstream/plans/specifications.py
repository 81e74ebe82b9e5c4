"""DuckDB reference queries that specify the expected output of the reports.

They are written for clarity on a single machine and share no code with the Spark jobs, which are
tested against them. They expect the recorded tables as views and the time zone set to UTC.
A ``-- uses:`` line lists the shared CTEs in ``terms/`` that a query depends on.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_TERMS_DIR = _PLANS_DIR / "terms"


def list_specified_reports() -> list[str]:
    """Return the names of the reports that have a specification."""
    return sorted(
        path.stem for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _TERMS_DIR
    )


def load_specification(report: str) -> str:
    """Load a report's specification as a self-contained SQL query."""
    (path,) = (
        path for path in _PLANS_DIR.glob(f"*/{report}.sql") if path.parent != _TERMS_DIR
    )
    return with_shared_ctes(path.read_text())


def with_shared_ctes(query: str) -> str:
    """Return the query with the shared CTEs it depends on prepended."""
    ctes = _resolve_ctes(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively resolve a query's shared CTEs and return them in dependency order."""
    ctes = {}
    for names in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
        for name in names.split(", "):
            sql = (_TERMS_DIR / f"{name}.sql").read_text()
            ctes |= _resolve_ctes(sql) | {name: sql}
    return ctes
