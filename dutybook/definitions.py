"""Reference queries in DuckDB SQL that define each job's expected output from the raw tables.

The queries are stored alongside the jobs in ``plans/sql`` and ``streaming/sql``. They favor
readability over scalability, and the tests compare each job against its reference query.
"""

import re
from importlib import resources

_PACKAGES = ("dutybook.plans", "dutybook.streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load the query in ``<name>.sql``, recursively expanding ``{{other}}`` includes."""
    for package in _PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            return _INCLUDE.sub(
                lambda match: load_sql_definition(match[1]), file.read_text("utf-8")
            )
    raise KeyError(name)
