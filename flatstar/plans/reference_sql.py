"""Reference SQL, one file per result it states, for checking jobs against
an independent engine (DuckDB) over the same Parquet tables registered as
views under their stem names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Result name -> SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
