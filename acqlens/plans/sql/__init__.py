"""DuckDB reference SQL for the models, one ``<model>.sql`` file each.

A file may read the input tables and other models by name.  ``reference_sql``
inlines the models a query depends on as common table expressions, so the
result runs against the input tables alone.  The library itself does not
use these files; tests compare the Spark models with them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _sources() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }


def available() -> list[str]:
    """Names of the models that have reference SQL."""
    return sorted(_sources())


def _body(name: str) -> str:
    lines = [ln for ln in _sources()[name].splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str) -> list[str]:
    text = _body(name)
    return [m for m in _sources() if m != name and re.search(rf"\b{re.escape(m)}\b", text)]


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` over the input tables."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join((*path, n))}")
        for d in _deps(n):
            visit(d, (*path, n))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
