"""Reference SQL definitions of job results.

If a job can be expressed in plain SQL, the ``sql`` directory of its package contains an equivalent DuckDB
query over the input tables. These queries specify the results exactly, and the tests compare each job's
output with its query. A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL query for the named job, expanding placeholders recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: load_sql_definition(identifier)
            for identifier in template.get_identifiers()
        }
    )
