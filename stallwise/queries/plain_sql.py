"""A second, plain statement of what each exact query returns, in DuckDB's SQL.

The statements lie in the `sql` folder beside the code that they describe, and the tests compare the
two. They round in whole cents or tenths, where halves are exact in floating point, and count time
in microseconds: a day has 864e8.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """The statement `name` of a subpackage, such as 'reports', 'plans' or 'streaming'."""
    return (resources.files(f"stallwise.{package}") / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )
