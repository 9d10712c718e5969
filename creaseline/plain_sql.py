"""DuckDB SQL reference implementations of the queries, used to verify their results independently.

Each statement is a file in the ``sql`` folder next to the query's code. It references exported tables by
name, and can reference other statements by declaring them on its first line: ``-- uses: first, second``.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements by name, with each statement's dependencies prepended as CTEs."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sorted(sql_by_name)}
