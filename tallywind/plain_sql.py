"""Reference implementations of each query in plain DuckDB SQL over the raw tables.

Statements live in the ``sql`` directory next to each query's code and are named after their output.
They favour readability over performance, and the tests validate the Spark jobs against them.
A statement can query others as tables by declaring dependencies in lines such as ``-- uses: a, b``.
"""

from functools import cache
from pathlib import Path

USES = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_texts())


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_texts()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    headers = [line for line in _texts()[name].splitlines() if line.startswith(USES)]
    direct_deps = [
        dep.strip() for line in headers for dep in line.removeprefix(USES).split(",")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _texts() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
