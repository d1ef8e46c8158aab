"""What the queries return, stated a second time in plain DuckDB SQL so that tests can compare the two.

Each package keeps its statements in `sql/<name>.sql`. They read the input tables by name, and
`${other}` stands for the result of another statement. No job runs them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _sql_files()


def expected_sql(name: str) -> str:
    """The statement of that name, with the statements that it builds on written out."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda use: f"(\n{expected_sql(use[1])})",
        _sql_files()[name].read_text(),
    )
