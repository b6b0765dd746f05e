"""DuckDB SQL that states the result of the queries plain SQL can express.

Each file in ``salesflow/operators/sql`` is named after the query it states
and reads views named after the tables (``ventas_loaded``, ``ventas_raw``,
``etl_log``, ``ventas_rejected``). The SQL is an independent statement of the
result, used to test the Spark jobs; it is not used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text.

    Files whose name starts with ``_`` are shared fragments: ``{prepared_feed}``
    in a query file stands for ``_prepared_feed.sql`` (the feed after every
    row-level cleaning step, as common table expressions).
    """
    fragment = (SQL_DIR / "_prepared_feed.sql").read_text()
    return {
        p.stem: p.read_text().replace("{prepared_feed}", fragment)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }
