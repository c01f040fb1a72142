"""DuckDB statements that state, in plain SQL, what some jobs return.

They are kept beside the jobs as ``sql/<job>.sql`` and read the same tables
registered as views under their own names.  The tests run both sides and
compare results; the statements are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
