"""Reference SQL statements, one file per query, that state in plain SQL what a query returns.

They run over views named like the landing tables (geo_dim, shipments,
delivery_tasks, mart_history, ...), for example in DuckDB, and serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("lastmile.operators.sql",)


def reference_sql(name: str) -> str:
    for pkg in _FOLDERS:
        path = resources.files(pkg) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for pkg in _FOLDERS:
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
