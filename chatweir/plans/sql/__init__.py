"""Reference queries in DuckDB SQL that define each job's expected output from the landed tables.

Tests compare job results against these statements. A statement can declare dependencies on others
in a ``-- uses:`` line.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    paths = files(__name__).iterdir()
    return sorted(
        path.name.removesuffix(".sql") for path in paths if path.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` with its dependencies inlined as CTEs."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_statement(dep)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
