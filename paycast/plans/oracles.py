"""DuckDB SQL that states what a job returns, one ``.sql`` file per job in ``sql/``.

The SQL reads the same tables registered as views under their names
(``survey_responses``, ``request_log``, ...).  Tests compare each job's rows
with it; jobs whose result no SQL can state exactly (models, approximations,
permissive JSON decoding) have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
