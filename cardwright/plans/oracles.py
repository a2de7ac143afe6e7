"""DuckDB SQL stating what some jobs return, over the tables registered as views under
their own names. Used by the tests to check the Spark jobs against an independent engine."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared CTE blocks that several statements start from.
_BLOCKS = ("card_elements", "response_facts")


def duckdb_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with its shared blocks filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for block in _BLOCKS:
        marker = "{" + block + "}"
        if marker in text:
            body = (SQL_DIR / f"_{block}.sql").read_text(encoding="utf-8")
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def statements() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
