"""Reference DuckDB queries that define each job's expected output for the tests. They are not designed to scale.

`sql/<job>.sql` reads the input tables by name. `@<name>` expands to the query in `sql/shared/<name>.sql`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _expand_sql_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return "(" + _expand_sql_includes(_SQL_DIR / "shared" / f"{match[1]}.sql") + ")"

    return re.sub(r"@(\w+)", resolve_include, path.read_text(encoding="utf-8"))


def load_expected_sql() -> dict[str, str]:
    """Load the reference queries, keyed by job name."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
