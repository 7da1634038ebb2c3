"""DuckDB reference queries that compute the jobs' expected results from the input tables.

The queries favour clarity over speed and share no code with the jobs; the tests compare their
results. Surrogate ids are omitted because their values are unspecified.
"""

from importlib import resources

_FOLDER = resources.files(__name__)
_SHARED_CTES_NAME = "shared_terms"


def statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = {
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(names - {_SHARED_CTES_NAME})


def statement(name: str) -> str:
    """Return a job's executable reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `facts` and `stakes`, to a query."""
    return f"{_read_sql(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
