"""DuckDB reference queries for the plans, written independently of the Spark code.

``<plan>.sql`` runs against views named after the input datasets. The tests compare each plan with its query.
A ``{{name}}`` placeholder expands to the subquery in ``shared/<name>.sql``, falling back to ``<name>.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its subquery placeholders."""
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = (
        shared_path if shared_path.exists() else _SQL_DIR / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def load_statements() -> dict[str, str]:
    """Load every plan's SQL statement, keyed by plan name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
