"""Reference DuckDB queries that specify each job's output, over views named after the input tables.

The queries favor clarity over scalability. Tests compare each job's output with its query. A query
can reference another with a `{name}` placeholder.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = _PACKAGE_DIR / "plans" / "sql" / "_shared_terms.sql"


def load_specs(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load each `sql/<job>.sql` under `root`, expanding references and prepending the shared SQL definitions."""
    statements = _read_statements(root)
    all_statements = _read_statements(_PACKAGE_DIR) | statements

    def expand_refs(statement: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: expand_refs(all_statements[match[1]]),
            statement,
        )

    shared_sql = _SHARED_TERMS_PATH.read_text()
    return {
        name: f"{shared_sql}SELECT * FROM (\n{expand_refs(statement)})"
        for name, statement in statements.items()
    }


def _read_statements(root: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in sorted(root.glob("**/sql/[!_]*.sql"))
    }
