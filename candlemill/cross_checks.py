"""Reference SQL for the named queries, used to validate results on a small copy of the data.

The statements live in each package's ``sql`` folder, use the DuckDB dialect, and query views named
after the input tables. They favour clear correctness over speed. A ``${name}`` placeholder expands
to the contents of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: statement(ref) for ref in template.get_identifiers()}
    )
