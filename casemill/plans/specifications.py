"""Reference SQL that specifies each job's output, used to verify the jobs against another engine (DuckDB).

The queries are stored in `sql/` next to the jobs, one relation per file. They favor clarity over speed
and share no code with the jobs. A file declares its dependencies in a `-- uses:` line, where
`relation as table` substitutes a relation for an input table.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).parents[1].glob("**/sql/*.sql")
}


def has_specification(name: str) -> bool:
    return name in _SQL_FILES


def build_specification_sql(name: str) -> str:
    """Build a self-contained query for the named relation, reading from views named after the input tables."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})"
        for alias, sql in dict(_resolve_relations(name, name)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_relations(name: str, alias: str) -> Iterator[tuple[str, str]]:
    """Yield (alias, SQL) pairs for a relation and its transitive dependencies, dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = ",".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
    for dependency, dependency_alias in re.findall(
        r"(\w+)(?: as (\w+))?", dependencies
    ):
        yield from _resolve_relations(dependency, dependency_alias or dependency)
    yield alias, sql
