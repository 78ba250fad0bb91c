"""Reference DuckDB queries that define each job's expected output with default arguments.

The files are stored in ``sql`` directories next to the jobs. They favor readability over speed,
and the tests validate the Spark jobs against them. A ``-- uses: a, b as c`` directive includes
other SQL files as CTEs, optionally with an alias.
"""

import re
from importlib.resources import files

_PACKAGES = ("valuesift.plans", "valuesift.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql_source(name: str) -> str:
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")


def build_definition_sql(name: str) -> str:
    """Build one query from the named SQL file, recursively inlining its dependencies as CTEs."""
    source = _read_sql_source(name)
    uses_match = _USES_PATTERN.search(source)
    if not uses_match:
        return source
    ctes = []
    for dependency in uses_match.group(1).split(", "):
        dependency_name, _, alias = dependency.partition(" as ")
        ctes.append(
            f"{alias or dependency_name} AS (\n{build_definition_sql(dependency_name)})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{source})\n"
