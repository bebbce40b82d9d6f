"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is one query over the raw tables registered as views under their
table names. A first line ``-- needs: <prefix>`` prepends the shared ``sql/<prefix>.sql`` CTE.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        prefix = first.split(":", 1)[1].strip()
        text = load(prefix) + "\n" + text
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
