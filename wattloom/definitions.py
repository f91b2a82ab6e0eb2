"""Load the reference SQL (DuckDB dialect) that defines a job's expected output.

Each `.sql` file is stored next to the code it describes and references input tables by name.
It serves as a readable specification, and the tests validate the Spark job against it. A
`-- include: name` directive expands to the shared SQL in `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(lambda match: load_definition(match[1]), sql)
