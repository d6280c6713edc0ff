"""Reference SQL of the named jobs, for checking them against another engine.

Each ``sql/<name>.sql`` file states in plain SQL what the job of that name
returns for the packaged run date, over views named after the input tables.
A file may use another file's query as a subquery by writing ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` replaced by that query in parentheses."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        raise KeyError(f"no reference SQL for {name!r}")
    text = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
