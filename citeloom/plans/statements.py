"""Reference implementations of the queries in DuckDB SQL, used by the tests to compute expected results.

The statements favour obvious correctness over performance. A ``-- uses: a, b`` line includes other
statements as CTEs, and ``${white}`` is a placeholder for the whitespace characters.
"""

import re
from pathlib import Path

from citeloom.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return list(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained SQL query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("${white}", WHITE_SPACE)


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
