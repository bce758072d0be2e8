"""Reference implementations of the queries in DuckDB SQL, used to independently validate the Spark jobs.

Each query's SQL file is named after it, is stored next to its code, and reads the data directory's tables as
views. Shared subqueries are stored in this package. ``{{name}}`` expands to the statement in ``name.sql``. The
statements favour readability over scalability and are intended for test data.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_SQL_FILES = {file.stem: file for file in _SHARED_SQL_DIR.parent.glob("*/*.sql")}


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        name for name, file in _SQL_FILES.items() if file.parent != _SHARED_SQL_DIR
    )


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", template
    )
