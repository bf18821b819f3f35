"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its `sql` directory, one file per result. They specify the expected output without
regard to scalability, and tests compare the Spark jobs against them. `${name}` includes another file.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement and expand its includes. It expects views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            include: load_sql_definition(include)
            for include in template.get_identifiers()
        }
    )
