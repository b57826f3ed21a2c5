"""Loading the SQL statements kept beside the jobs.

Each ``.sql`` file states in plain SQL, over tables named as in the warehouse
export, what one job returns; the test suite runs them in DuckDB and compares
the Spark result with them. A file lives in the subpackage whose code computes
the same result. ``@name@`` inside a statement is replaced by the statement of
``name.sql``, so shared steps are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z_]+)@")
_PACKAGES = (
    "keyscope.operators",
    "keyscope.sources",
    "keyscope.plans",
    "keyscope.streaming",
)


def sql_path(name: str):
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate
    raise FileNotFoundError(f"no statement named {name}")


def load_sql(name: str) -> str:
    """The statement ``name.sql`` with its includes expanded."""
    text = sql_path(name).read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", body).strip().rstrip(";")


def statement_names() -> list[str]:
    """Names of every statement shipped with the library."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
