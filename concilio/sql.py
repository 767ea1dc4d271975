"""Load the DuckDB SQL reference implementations that independently specify each query's expected result.

Each statement is stored in a ``sql`` folder next to its query's code and references the input tables by name.
A statement can also reference another statement's result by that file's stem.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load every SQL statement in the package and ``extra_folders``, prepending its dependencies as CTEs."""
    files = [
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.rglob("*.sql")
    ]
    statements = {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}
    dependencies = {
        name: set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)) & statements.keys()
        for name, sql in statements.items()
    }
    sorted_names = list(
        TopologicalSorter(
            {name: sorted(deps) for name, deps in dependencies.items()}
        ).static_order()
    )
    for name in sorted_names:
        dependencies[name] = dependencies[name].union(
            *(dependencies[dep] for dep in dependencies[name])
        )

    def prepend_ctes(name: str) -> str:
        if not dependencies[name]:
            return statements[name]
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{statements[dep]})"
            for dep in sorted_names
            if dep in dependencies[name]
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"

    return {name: prepend_ctes(name) for name in statements}
