"""Reference SQL for the queries that SQL can state exactly.

Each ``sql/<query>.sql`` file holds DuckDB SQL for one query over the source
tables registered as views under their own names.  Bodies build on the named
steps of ``sql/trip_models.sql`` (staging, union and more); a body either is a ``SELECT`` or continues the ``WITH`` list with
``, name AS (...)``.  The test suite runs each query and its SQL and compares
the rows.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "trip_models"


def _read(name: str) -> str:
    return resources.files("farebox.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("farebox.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _PREFIX)


def model_steps() -> str:
    """The shared ``WITH`` list of named trip-model steps."""
    return _read(_PREFIX).rstrip()


def with_model_steps(body: str) -> str:
    """Complete SQL: the model steps followed by a query body."""
    return f"{model_steps()}\n{body.strip()}\n"


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    return with_model_steps(_read(name))


def all_reference_sql() -> dict[str, str]:
    """Reference SQL for every query that has one."""
    return {name: reference_sql(name) for name in available()}
