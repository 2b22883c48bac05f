"""Reference SQL for jobs whose result plain SQL over the raw tables can state.

Each ``<name>.sql`` file computes what the job of the same name returns, written
for DuckDB over the raw landing tables registered as views under their own names.
The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
