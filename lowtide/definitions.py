"""Reference SQL definitions of the job outputs, which the tests run in DuckDB to validate the Spark code.

Each ``.sql`` file sits next to the code whose output it defines and references the landed tables by name.
A ``-- uses: a, b`` directive also lets it query the results defined in ``a.sql`` and ``b.sql``.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in dependency order, followed by ``name`` itself."""
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
