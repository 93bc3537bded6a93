"""DuckDB reference queries that define a job's expected output. The tests compare each job with its query.

Each query is named after its job, lives in the ``sql`` directory of the job's package, and reads the extracts
as views. A ``${name}`` placeholder expands to another query, inlined as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def duckdb_sql(name: str) -> str:
    """Return the named query with its placeholders expanded recursively."""
    template = STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", template)
