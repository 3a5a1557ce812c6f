"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes the named query's result directly from
the tables, registered as views under their own names.  The test suite runs
both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Shared steps: a query starting ``WITH /*name*/`` gets ``name.sql.part`` in
# place of the marker (the topic decoder, the training feature rows).
FRAGMENTS = ("decoded_topic", "training_feature_rows")


def reference_sql() -> dict[str, str]:
    parts = {name: (SQL_DIR / f"{name}.sql.part").read_text() for name in FRAGMENTS}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        sql = path.read_text()
        for name, text in parts.items():
            sql = sql.replace(f"/*{name}*/", text)
        out[path.stem] = sql
    return out
