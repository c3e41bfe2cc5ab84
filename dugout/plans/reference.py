"""Reference SQL (DuckDB dialect) stating what several queries return.

The ``.sql`` files sit beside the operators they describe
(``dugout/operators/<query>.sql``).  Each is a self-contained query over the
input tables registered as views under their names (``roster_loads`` and the
landed feeds); tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


MEASURES = ".measures.sql"
AUDIT_COLUMNS = ("dbt_created_at", "dbt_updated_at")


def _sql_files(suffix: str) -> dict[str, str]:
    out = {}
    for entry in resources.files("dugout.operators").iterdir():
        name = entry.name
        if name.endswith(suffix) and (suffix == MEASURES or not name.endswith(MEASURES)):
            out[name[: -len(suffix)]] = entry.read_text()
    return dict(sorted(out.items()))


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text (the query's full output)."""
    return _sql_files(".sql")


def measures_sql() -> dict[str, str]:
    """Map of query name to reference SQL of its output without the build-time audit columns.

    Models stamped with the build time cannot be reproduced by a second
    engine; their other columns can (``<query>.measures.sql``).
    """
    return _sql_files(MEASURES)
