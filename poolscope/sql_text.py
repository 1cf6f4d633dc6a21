"""Plain SQL versions of the queries, for cross-checking their results on a second engine.

Each package stores its statements in ``sql/NAME.sql``, written in DuckDB's dialect against views named after the input
tables. An ``{{other}}`` placeholder expands to the statement named ``other``, as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_REGEX = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_paths() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the statement ``name``, recursively expanding its includes."""
    template = statement_paths()[name].read_text(encoding="utf-8")
    return _INCLUDE_REGEX.sub(lambda match: f"(\n{load_sql(match[1])})", template)
