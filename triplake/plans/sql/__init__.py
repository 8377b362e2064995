"""Reference implementations of the plans in DuckDB SQL.

Each file is named after its plan and queries views named after the export's tables.
The statements favor clear correctness over performance; tests compare plan output against them.
"""

from importlib.resources import files

_SHARED_CTES = "shared_tables"


def plans_with_sql() -> list[str]:
    """Return the names of the plans that have a reference SQL statement."""
    filenames = (
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in filenames} - {_SHARED_CTES})


def get_statement(plan: str) -> str:
    """Return the complete SQL statement for ``plan``."""
    return prepend_ctes(_read(plan))


def prepend_ctes(query: str) -> str:
    """Prepend the shared common table expressions to ``query``."""
    return f"WITH\n{_read(_SHARED_CTES)}SELECT * FROM (\n{query})"


def _read(stem: str) -> str:
    return files(__name__).joinpath(f"{stem}.sql").read_text(encoding="utf-8")
