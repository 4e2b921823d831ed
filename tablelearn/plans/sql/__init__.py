"""DuckDB SQL that states the result of the jobs whose output is exactly
determined.  Each file is named for the job it checks and reads the input
tables as views named after them."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
