"""DuckDB reference implementations of the queries, for tests and for readers who prefer SQL.

Each statement lives in the ``sql`` directory of its query's package. They favour clarity over scalability, and no
job runs them. Within a statement, ``@name`` references another statement, and ``@name(other)`` references that
statement with ``other`` substituted for the raw table.
"""

from __future__ import annotations

import re
from pathlib import Path

_RAW_TABLE = "diabetic_data"
_REFERENCE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str, raw_table: str = _RAW_TABLE) -> str:
    """Load the named statement as a self-contained query over the tables in a data directory."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"), raw_table)


def expand_references(sql_text: str, raw_table: str = _RAW_TABLE) -> str:
    """Inline the statements referenced in ``sql_text`` as subqueries."""

    def resolve_reference(match: re.Match) -> str:
        name, source_name = match.groups()
        if name == _RAW_TABLE:
            return raw_table
        return f"(\n{load_statement(name, f'({load_statement(source_name)})' if source_name else raw_table)})"

    return _REFERENCE_PATTERN.sub(resolve_reference, sql_text)
