"""Reference SQL implementations of the jobs (DuckDB dialect) over the source tables.

Each file is named after its job and favors readability over speed. Tests compare its result with the job's output.
A ``$job_name`` placeholder expands to that job's query.
"""

import re
from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    names = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in names} - {_SHARED_VIEWS_NAME})


def definition(job: str) -> str:
    """Return a job's query with placeholders expanded and the shared views prepended."""
    return with_shared_views(
        re.sub(r"\$(\w+)", lambda match: _read_sql_file(match[1]), _read_sql_file(job))
    )


def with_shared_views(statement: str) -> str:
    return f"{_read_sql_file(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
