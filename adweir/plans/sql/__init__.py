"""DuckDB SQL equivalents of some predefined plans, querying views named after the tables."""

from importlib import resources


def load_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by plan name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8")) for file in files
        )
    )
