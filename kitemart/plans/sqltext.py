"""Access to the plain-SQL statements stored beside the jobs.

Several jobs have an independent statement of their result in SQL over the source
tables (registered under their own names). Tests run those statements on a second
engine and compare the rows with the Spark job's output.
"""

from __future__ import annotations

from importlib import import_module, resources


def read_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))


def package_sql(package: str) -> dict[str, str]:
    """Every statement of a job package: its ``.sql`` files and, if present, the ``SQL``
    table of the package's ``*_sql`` modules."""
    out = {name: read_sql(package, name) for name in sql_names(package)}
    for p in resources.files(package).iterdir():
        if p.name.endswith("_sql.py"):
            module = import_module(f"{package}.{p.name[:-3]}")
            out.update(getattr(module, "SQL", {}))
    return out
