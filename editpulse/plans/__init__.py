"""Predefined reports and jobs that run against a data directory.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans
that write data also take ``work_dir``, which defaults to a scratch directory under
``spark.checkpoint.dir``. If a plan can be expressed in plain SQL, ``sql/<name>.sql`` holds the
equivalent DuckDB query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from editpulse.plans import (
    activity,
    audits,
    community,
    history,
    ingest,
    lateness,
    learning,
    live,
    serving,
    spikes,
)

MODULES = (
    ingest,
    live,
    serving,
    history,
    activity,
    spikes,
    lateness,
    audits,
    community,
    learning,
)

_USES_PREFIX = "-- uses: "


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the equivalent DuckDB query over the input tables for each plan that has one.

    A file may start with a ``-- uses:`` header listing the CTEs to include from ``sql/shared``.
    """
    sql_dir = resources.files(__name__) / "sql"
    statements = {}
    for file in sql_dir.iterdir():
        if not file.name.endswith(".sql"):
            continue
        statement = file.read_text(encoding="utf-8")
        if statement.startswith(_USES_PREFIX):
            header, _, body = statement.partition("\n")
            shared_ctes = ",\n".join(
                (sql_dir / "shared" / f"{name}.sql").read_text(encoding="utf-8")
                for name in header.removeprefix(_USES_PREFIX).split(", ")
            )
            statement = f"WITH RECURSIVE\n{shared_ctes}SELECT * FROM (\n{body})"
        statements[file.name.removesuffix(".sql")] = statement
    return statements
