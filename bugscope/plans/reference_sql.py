"""Reference SQL (DuckDB dialect) stating what a job returns, for cross-checking.

Each ``sql/<name>.sql`` file (here, or beside the streaming jobs) is one query over the input tables registered as
views under their own names. A first line ``-- needs: a, b`` names shared
relations (other files) that the query reads; they are put in front of it as
common table expressions, in dependency order.
"""

from __future__ import annotations

import os
from functools import cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
STREAMING_SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming", "sql")
SQL_DIRS = (SQL_DIR, STREAMING_SQL_DIR)


@cache
def _raw(name: str) -> str:
    for folder in SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise FileNotFoundError(f"no reference SQL named {name}")


def _needs(name: str) -> list[str]:
    first = _raw(name).lstrip().splitlines()[0]
    if first.startswith("-- needs:"):
        return [n.strip() for n in first.removeprefix("-- needs:").split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def available() -> list[str]:
    return sorted(f[:-4] for d in SQL_DIRS for f in os.listdir(d) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete, self-contained SQL text of ``name`` with its shared relations inlined."""
    deps = _order(name, [])
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
