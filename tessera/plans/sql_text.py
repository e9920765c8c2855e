"""Reference SQL kept beside the queries it describes.

Each ``sql/<query>.sql`` file states, in plain DuckDB SQL over the input
tables, what one query returns.  The tests run it next to the Spark query and
compare the rows.  Loan reports share the cleaning steps in
``sql/loan_book_ctes.sql``, which defines the ``book`` they select from.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_LOAN_PREFIX = "loan_book_ctes"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def loan_sql(name: str) -> str:
    """SQL for one loan query, with the shared cleaning steps in front."""
    return f"WITH {_strip_comments(_read(_LOAN_PREFIX))}\n{_read(name)}"


def plain_sql(name: str) -> str:
    """SQL for a query that needs no shared steps."""
    return _read(name)


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _LOAN_PREFIX)
