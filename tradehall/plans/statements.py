"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

Each package keeps these statements in its ``sql`` directory, one file per result, and the tests compare its
queries against them. A statement can select from any other statement by name.
"""

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the marketplace tables."""
    return prepend_ctes(_SQL_FILES[name].read_text())


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each statement that ``query`` references."""
    dependencies = sorted(_SQL_FILES.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", query))
    ctes = ", ".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if dependencies else query
