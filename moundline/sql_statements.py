"""Reference DuckDB statements, stored next to the queries, that define each query's result.

They are written for clarity rather than scale and serve as an independent test oracle.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in the package."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/*.sql")}


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql` and expand its includes."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    return expand_includes(path.read_text("utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
