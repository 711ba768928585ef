"""SQL statements of what each job returns, for checking the jobs with another engine.

Each ``sql/<job>.sql`` file states in plain SQL, over views named like the input
tables, what the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have such a SQL statement."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
