"""Reference queries in DuckDB SQL for validating job results on small datasets.

Each ``.sql`` file is stored next to its job and reads the input tables by name. Within a file,
``@name`` inlines another query and ``@name(x)`` expands one of the :data:`SQL_MACROS`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_MACROS = {
    "finite": "CASE WHEN isfinite(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END",
    "log1p": "ln(CASE WHEN {x} > -1 THEN 1 + {x} END)",
    "present": "CASE WHEN {x} NOT IN ('', 'NA', 'NaN') THEN {x} END",
    "decimal": r"CASE WHEN regexp_full_match({x}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    " AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END",
}


def load_query(name: str) -> str:
    """Load ``<name>.sql`` and expand its macros and query references."""
    [path] = Path(__file__).parent.rglob(f"{name}.sql")

    def expand_reference(match: re.Match[str]) -> str:
        ref_name, argument = match.groups()
        return (
            SQL_MACROS[ref_name].format(x=argument)
            if argument
            else f"({load_query(ref_name)})"
        )

    return re.sub(
        r"@(\w+)(?:\(([\w.]+)\))?", expand_reference, path.read_text(encoding="utf-8")
    )
