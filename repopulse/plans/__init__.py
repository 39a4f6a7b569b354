"""Jobs: one function per published table or report, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw export tables as Parquet
(``raw_repositories``, ``raw_commits``, ``raw_pull_requests``, ``raw_issues``).

Reference SQL for the jobs whose result can be stated in SQL lives in
``repopulse/plans/sql``, one file per job, in the DuckDB dialect over views
named after the raw tables.  A file may start with ``-- uses: a, b`` to build
on other files' results by name; :func:`reference_sql` prepends those as
common table expressions, so each returned statement stands alone.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _sql_text(name: str) -> str:
    return resources.files("repopulse.plans").joinpath("sql", f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    found = _USES.search(text)
    return [n.strip() for n in found.group(1).split(",")] if found else []


def reference_sql(name: str) -> str:
    """A self-contained SQL statement that states the result of job ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_sql_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _sql_text(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_sql_text(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("repopulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
