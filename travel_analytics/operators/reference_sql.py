"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `<name>.sql` file beside the operators computes one query from the
input tables, written independently of the Spark code, and the tests compare
the two.  Files may read the views `clean` (clean observations) and `daily`
(the daily summary); `reference_sql` adds those as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Query name -> SQL file, for the few whose file is named after what it computes.
FILES = {
    "clean_observations": "clean_observations",
    "build_daily_summary": "daily_summary",
}


def _read(stem: str) -> str:
    text = (SQL_DIR / f"{stem}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _uses(sql: str, view: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{view}\b", sql) is not None


def reference_sql(name: str) -> str:
    """Full SQL for a query over the input tables (views named after the tables)."""
    body = _read(FILES.get(name, name))
    ctes = []
    needs_daily = name != "build_daily_summary" and _uses(body, "daily")
    if name != "clean_observations" and (needs_daily or _uses(body, "clean")):
        ctes.append(f"clean AS ({_read('clean_observations')})")
    if needs_daily:
        ctes.append(f"daily AS ({_read('daily_summary')})")
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        # Merge the file's own common table expressions after the shared ones.
        return f"WITH {', '.join(ctes)},\n{body[5:]}"
    return f"WITH {', '.join(ctes)}\n{body}"


def available() -> list[str]:
    """Query names that have reference SQL."""
    stems = {p.stem for p in SQL_DIR.glob("*.sql")}
    names = {q for q, stem in FILES.items() if stem in stems}
    return sorted(names | (stems - set(FILES.values())))
