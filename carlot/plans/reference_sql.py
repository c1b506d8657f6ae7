"""Reference SQL (DuckDB dialect) stating what each query returns.

``warehouse_layers.sql`` defines every layer as a common table expression over
the source tables; each ``{query}.sql`` is the final SELECT. Used by the tests
to check the Spark jobs against an independent statement of the same rules.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

SQL_PACKAGE = "carlot.plans.sql"


@cache
def _text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(SQL_PACKAGE).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse_layers.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for ``name``: the layer definitions plus its SELECT."""
    return _text("warehouse_layers") + "\n" + _text(name)
