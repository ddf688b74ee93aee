"""Reference implementations of the queries in plain SQL (DuckDB dialect), as executable documentation.

Each package keeps one file per query in its `sql` directory, written for clarity rather than speed. A `{name}`
placeholder expands to the statement in the file of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def plain_sql(name: str) -> str:
    """Return a self-contained SQL statement for the query `name`, over views named after the input tables."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{plain_sql(match[1])}\n)",
        _load_statements()[name],
    )
