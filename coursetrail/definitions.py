"""Reference SQL definitions of the queries.

A ``NAME.sql`` file next to a query's code defines its expected result in DuckDB SQL, written for
clarity rather than scale. The tests compare the Spark jobs against these definitions. A definition
may select from others by declaring them as dependencies in a ``-- Uses:`` line.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by definition name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def definition(name: str) -> str:
    """Load the SQL definition ``name``, ready to run against views of the source tables."""
    return prepend_definitions(
        find_definition_files()[name].read_text(encoding="utf-8")
    )


def prepend_definitions(statement: str) -> str:
    """Prepend the definitions that a statement depends on as CTEs."""
    match = _USES_DIRECTIVE_RE.search(statement)
    if not match:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{definition(name)})" for name in match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
