"""Independent statements, in DuckDB's SQL, of what the queries return. The tests compare the two."""

from importlib.resources import files

# Common table expressions that every statement may use.
SHARED_SQL_NAME = "cleaned_inputs"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def duckdb_sql(query: str) -> str:
    """The statement for a query, over views named after the snapshot's tables."""
    return f"{_read_sql(SHARED_SQL_NAME)}SELECT * FROM (\n{_read_sql(query)})"


def baseline_sql(name: str) -> str:
    """The statement of exact figures, or of a plain guess, against which an estimate is held."""
    return duckdb_sql(f"baselines/{name}")


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    names = {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(names - {SHARED_SQL_NAME})
