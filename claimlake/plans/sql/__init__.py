"""Reference SQL (DuckDB dialect) stating what several catalogue queries return.

Each `<query>.sql` file beside this module is a plain-SQL statement of one query's
result over the input tables registered as views under their own names. Tests run it
with DuckDB and compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
