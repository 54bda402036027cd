"""Reference SQL definitions of each job's output with default arguments.

The `.sql` files next to the jobs express each rule as directly as possible in DuckDB SQL, without optimizing
for scale. Tests compare job output against them. Within a file, `${name}` expands to another file's query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the source tables, inlining `${name}` references as subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
