"""Reference DuckDB SQL for the jobs, using their default parameters and not tuned for scale.

Each statement is named after its job and stored in the `sql` directory next to it. The tests
compare the two implementations; no job runs these statements.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE / "plans" / "sql" / "shared_views.sql"
_SQL_FILES = {
    file.stem: file
    for file in _PACKAGE.glob("**/sql/*.sql")
    if file != _SHARED_VIEWS_PATH
}

SQL_JOBS = sorted(_SQL_FILES)


def with_shared_views(query: str) -> str:
    """Prepend the shared views as CTEs, so that a query needs only the four source tables."""
    return f"WITH\n{_SHARED_VIEWS_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def load_statement(job: str) -> str:
    """Load the runnable SQL statement for a job in `SQL_JOBS`."""
    return with_shared_views(_SQL_FILES[job].read_text())
