"""SQL statements of what several queries return, written for DuckDB over the raw
tables registered as views under their own names.

`clean_layer.sql` defines the clean tables, dimensions and facts as common table
expressions; each `<query>.sql` selects from them. They restate the queries in an
independent engine, so tests can compare the Spark results with them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "clean_layer.sql"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def statement(query: str) -> str:
    """The full SQL of one query: the shared clean-layer CTEs followed by its select."""
    return f"WITH {_text(PRELUDE).strip().rstrip(',')},\n{_text(query + '.sql').strip()}"


def query_statements() -> dict[str, str]:
    """Every query that has a SQL statement, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != PRELUDE
    )
    return {n: statement(n) for n in names}
