"""DuckDB SQL reference implementations of the jobs, used by the tests to verify job output.

Each ``sql/<job>.sql`` lives next to the job's code and reads the input tables as views. ``{{name}}`` includes the
statement in ``name.sql``, which may be another job's query or one of the ``shared`` fragments. ``{{stylesheet}}``
selects the document stylesheet.
"""

from __future__ import annotations

import re
from pathlib import Path

from shelfpress.operators.render import STYLESHEET

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}


def _load_statement(name: str) -> str:
    return (
        f"SELECT $${STYLESHEET}$$"
        if name == "stylesheet"
        else expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{_load_statement(match[1])})", sql
    )


def sql_statements() -> dict[str, str]:
    """Return the fully expanded SQL statement of every job that has one, keyed by job name."""
    return {
        name: _load_statement(name)
        for name, path in _SQL_FILES.items()
        if path.parent.name == "sql"
    }
