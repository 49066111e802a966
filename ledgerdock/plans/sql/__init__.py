"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark plans.

Each ``<query>.sql`` reads the tables of a data folder by name, and the views in ``_shared_views.sql``.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and name[0] != "_"
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, including the shared views."""
    return (
        f"{_read_sql_file('_shared_views')}\nSELECT * FROM (\n{_read_sql_file(name)})"
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
