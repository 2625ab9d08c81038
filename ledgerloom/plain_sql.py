"""Independent reference implementations of the queries, in plain single-node SQL for DuckDB.

The files live in each package's `sql` folder, and tests compare the Spark jobs against them.
A file may select from the source tables and from any other file by name. A directive such as
`-- with companies = extracted_companies` substitutes one file for another throughout the query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_query(query: str) -> str:
    """Prepend a query's dependencies as CTEs so that it runs directly on the source tables."""
    sql_by_name = sql_files()
    overrides = re.findall(r"^-- with (\w+) = (\w+)$", query, re.MULTILINE)
    sql_by_name = sql_by_name | {
        name: sql_by_name[substitute] for name, substitute in overrides
    }
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in dependencies:
                resolve_dependencies(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    resolve_dependencies(query)
    ctes = (f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items())
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )


def load_standalone_query(name: str) -> str:
    """Load the named SQL file as a standalone query."""
    return build_standalone_query(sql_files()[name])
