"""Reference SQL of the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` states in plain SQL (DuckDB dialect, tables as views
under their extract names) what the report of the same name returns.  Tests
run both and compare the rows.  A statement may build on another report's
statement by naming it as ``{{report}}``, which stands for that statement as a
parenthesised subquery.  Files whose name starts with ``_`` are shared
building blocks for such includes, not reports.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql() -> dict[str, str]:
    raw = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

    def expand(name: str, seen: tuple = ()) -> str:
        if name in seen:
            raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
        return _INCLUDE.sub(lambda m: "(\n" + expand(m.group(1), seen + (name,)) + "\n)", raw[name])

    return {name: expand(name) for name in raw if not name.startswith("_")}
