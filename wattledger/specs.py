"""Reference SQL that specifies each query's result, in DuckDB's dialect.

The specs are written for clarity, not speed, and the tests validate the Spark jobs against them.
Each is stored next to its query as ``<query>.sql`` and may use the shared views in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("terms.sql")


def load_spec_sql(query: Callable) -> str | None:
    """Return a query's spec as one statement over the warehouse tables, or ``None`` if missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return prepend_shared_views(path.read_text(encoding="utf-8"))


def prepend_shared_views(sql: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
