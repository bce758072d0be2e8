"""Reference implementations of the corpus queries in plain DuckDB SQL, for cross-checking results on test data."""

from pathlib import Path


def get_statement(name: str) -> str:
    """Return the SQL statement for the query function with the given name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
